"""Hot keys: one key holding a third of all rows must not change results or land in one task."""

import re
from contextlib import contextmanager

from pyspark.sql import functions as F

from strata.operators.dedup import keep_first
from strata.operators.joins import lookup_by_hash, lookup_join
from strata.operators.ordinals import file_order_row_id, first_appearance_key


def _hot_rows(spark, n=3000):
    # Made-up events: every third row belongs to the same truck at the same time.
    rows = [(i + 1, "HOT" if i % 3 == 0 else f"T{i % 97}", "2024-01-01" if i % 3 == 0 else f"2024-02-{i % 28 + 1:02d}",
             float(i)) for i in range(n)]
    return spark.createDataFrame(rows, "rid long, asset string, day string, v double")


def test_keep_first_with_a_hot_key(spark):
    df = _hot_rows(spark)
    kept = keep_first(df, ["asset", "day"], ["rid"])
    hot = kept.where(F.col("asset") == "HOT").collect()
    assert [r["rid"] for r in hot] == [1]
    expected = df.groupBy("asset", "day").agg(F.min("rid").alias("rid")).count()
    assert kept.count() == expected
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_first_appearance_key_with_a_hot_value(spark):
    df = _hot_rows(spark)
    keyed = {r["asset"]: r["k"] for r in first_appearance_key(df, ["asset"], "rid", "k").collect()}
    assert keyed["HOT"] == 1 and sorted(keyed.values()) == list(range(1, len(keyed) + 1))


@contextmanager
def _shuffled_joins(spark):
    """Joins shuffle both sides, as those of large tables do, and small partitions aren't merged."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_missing_keys_spread_over_tasks_in_a_shuffled_lookup(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        fact = _hot_rows(spark).select(F.col("rid").alias("_row_id"),
                                       F.when(F.col("asset") != "HOT", F.col("asset")).alias("asset"))
        dim = fact.select("asset").dropna().distinct().withColumn("asset_key", F.length("asset"))
        joined = lookup_join(fact, dim, ["asset"])
        assert joined.count() == fact.count()
        missing = joined.where(F.col("asset").isNull())
        assert missing.where(F.col("asset_key").isNotNull()).count() == 0
        tasks = missing.select(F.spark_partition_id().alias("p")).distinct().count()
        assert tasks > 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        if adaptive is None:
            spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", adaptive)


def test_a_common_pair_is_looked_up_by_many_tasks(spark):
    # Made-up delay pairs: half of all rows share one, others are null or unknown to the dimension.
    pairs = [(True, "Traffic"), (True, None), (None, "Weather"), (None, None), (False, ""), (False, "new")]
    rows = [(i, *pairs[0 if i % 2 else i // 2 % 6]) for i in range(3000)]
    fact = spark.createDataFrame(rows, "_row_id long, late boolean, reason string")
    dim = spark.createDataFrame([(*p, k) for k, p in enumerate(pairs[:5])], "late boolean, reason string, delay_key long")
    found = lookup_by_hash(fact, dim, ["late", "reason"], rows_per_task=100)
    assert found.columns == ["_row_id", "late", "reason", "delay_key"]
    expected = {pair: k for k, pair in enumerate(pairs[:5])}
    assert {r["_row_id"]: r["delay_key"] for r in found.collect()} == {r[0]: expected.get(r[1:]) for r in rows}
    with _shuffled_joins(spark):
        found = lookup_by_hash(fact, dim, ["late", "reason"], rows_per_task=100).where("reason = 'Traffic'")
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1750 and len(sizes) > 3 and max(sizes) < 1000


def test_row_numbers_shuffle_whole_rows_once(spark):
    rows = _hot_rows(spark).select(F.lit("a.csv").alias("file"), F.col("rid").alias("line"), "asset", "day", "v")
    plan = file_order_row_id(rows, "file", "line")._jdf.queryExecution().executedPlan().treeString()
    keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    # Whole rows and their starts meet by one column; only counts are dealt by others.
    assert keys.count("_copy_of") in (1, 2) and not re.search(r"hashpartitioning\(coalesce\(file", plan)
