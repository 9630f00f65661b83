"""Deduplication, withdrawal and key lookups shuffle keys, not whole rows."""

import pytest
from pyspark.sql import functions as F

from strata.operators.dedup import rows_with_ids
from strata.plans.medallion import DIMENSION_VALUES, EVENT_GRAIN, MEASURES, build_fact, deduplicate
from strata.plans.withdrawal import without_files
from strata.streaming.incremental import SILVER_COLUMNS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().treeString()


@pytest.mark.parametrize("broadcast_max", [100, 0])
def test_rows_are_picked_by_id(spark, broadcast_max):
    df = spark.range(1, 70_001).select("id", (F.col("id") * 2).alias("v"))
    ids = df.where("id % 7 = 3 OR id IN (1, 8, 9, 32768, 32769, 65536, 70000)").select("id")
    picked = rows_with_ids(df, ids, "id", broadcast_max)
    assert picked.columns == ["id", "v"]
    assert sorted(r["id"] for r in picked.collect()) == sorted(r["id"] for r in ids.collect())


def _events(spark):
    # Made-up events; every third repeats an earlier truck and time.
    texts = ["Asset_ID", "Shipment_Status", "Traffic_Status", "Logistics_Delay_Reason"]
    n = F.col("id") - F.when(F.col("id") % 3 == 2, 1).otherwise(0)
    return spark.range(300).select(
        (F.col("id") + 1).alias("_row_id"), F.concat(F.lit("2024-01-01 00:"), F.lpad((n % 60).cast("string"), 2, "0")).alias("Timestamp"),
        *[F.concat(F.lit("t"), (n % 50).cast("string")).alias(c) for c in texts],
        *[F.col("id").cast("double").alias(c) for c in MEASURES], F.lit(0).cast("long").alias("Logistics_Delay"),
        F.concat(F.lit("f"), (F.col("id") % 4).cast("string")).alias("_source_file"))


def test_deduplication_leaves_whole_rows_where_they_are(spark):
    events = _events(spark)
    kept = deduplicate(events)
    firsts = events.groupBy(*EVENT_GRAIN).agg(F.min("_row_id"))
    assert sorted(r["_row_id"] for r in kept.collect()) == sorted(r[2] for r in firsts.collect())
    assert "Exchange hashpartitioning" not in _plan(kept)


def test_event_times_are_looked_up_last(spark):
    silver = deduplicate(_events(spark)).withColumns({"Timestamp": F.col("Timestamp").cast("timestamp_ntz"),
                                                      "Logistics_Delay": F.lit(False)})
    dims = {t: silver.select(*v).distinct().withColumn(k, F.lit(1)) for t, (k, v) in DIMENSION_VALUES.items()}
    joins = [line for line in _plan(build_fact(silver, dims)).splitlines() if "Join" in line]
    assert "Timestamp" in joins[0]


def test_withdrawal_leaves_whole_rows_where_they_are(spark):
    bronze = _events(spark)
    silver = bronze.select(*[c for c in SILVER_COLUMNS if c in bronze.columns], F.lit(False).alias(SILVER_COLUMNS[-1]),
                           "_source_file").withColumns({"Timestamp": F.col("Timestamp").cast("timestamp_ntz"),
                                                        "Logistics_Delay": F.lit(False)})
    rows = without_files(silver, bronze, F.col("_source_file") == "f1")
    assert "Exchange hashpartitioning" not in _plan(rows)
