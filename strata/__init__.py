"""strata: layered (bronze / silver / gold) analytics on Spark.

The package turns raw tabular inputs into clean, queryable warehouse models and
the reports built on them:

* ``sources``   -- reading named tables, landing CSV text, writing layers and reports
* ``functions`` -- column expressions (null tokens, Unicode trimming, lenient
                   timestamp parsing, calendar parts)
* ``operators`` -- DataFrame -> DataFrame building blocks (dense ordinals,
                   keep-first dedup, size-checked lookups, quality flags, statistics)
* ``plans``     -- the jobs and queries composed from them (the logistics
                   medallion pipeline, dashboard measures, pizza and shapes
                   exploration, the pharmacy star and snowflake)
* ``streaming`` -- incremental versions of ingest and monthly measures
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
