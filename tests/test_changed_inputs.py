"""Derived layers follow their input, and lookups spread rows without a key."""

import pytest
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.operators.stats import histogram
from strata.plans import logistics
from tests.helpers import data_dir


@pytest.mark.parametrize("scheme", ["", "file://"])
@pytest.mark.parametrize("partitioned", [False, True])
def test_layers_are_rebuilt_when_files_are_added(spark, tmp_path, scheme, partitioned):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/shipment_events.parquet").withColumn("part", F.lit(1))
    path = f"{scheme}{tmp_path}/shipment_events.parquet"

    def add(some):
        writer = some.write.mode("append")
        (writer.partitionBy("part") if partitioned else writer).parquet(path)

    def events():
        silver = logistics.silver_rows(spark, f"{scheme}{tmp_path}").count()
        return silver, logistics.dashboard_measures(spark, f"{scheme}{tmp_path}").first()["total_events"]

    add(rows.filter("_line % 4 = 0"))
    before = events()
    add(rows.filter("_line % 4 = 1"))
    after = events()
    assert after[0] > before[0] and after[1] > before[1]


def test_run_time_reaches_bronze(spark):
    folder = data_dir("sf0.001")
    assert logistics.bronze_ingest(spark, folder, run_at="2030-05-05T00:00:00+00:00").count()
    stamped = logistics.silver_rows(spark, folder).select(F.col("_ingested_at").cast("string")).distinct().collect()
    assert len(stamped) == 1 and not stamped[0][0].startswith("2030")


def test_rows_without_a_key_spread_over_tasks(spark):
    fact = spark.range(20000).select(F.col("id").alias("_row_id"), F.when(F.col("id") % 10 == 0, F.col("id")).alias("k"))
    dim = spark.range(20000).select(F.col("id").alias("k"), F.col("id").alias("name"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = lookup_join(fact, dim, ["k"]).withColumn("task", F.spark_partition_id())
        missing = [r["n"] for r in joined.groupBy("task").agg(F.count_if(F.col("k").isNull()).alias("n")).collect()]
        assert sum(missing) == 18000 and max(missing) < 18000 / 3
        assert joined.filter("k = name").count() == 2000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_histogram_tells_tiny_steps_apart(spark):
    rows = spark.createDataFrame([(0.0,), (1e-8,), (3e-7,)], "x double")
    assert [r["bin"] for r in histogram(rows, ["x"]).filter("count > 0").orderBy("bin").collect()] == [0, 1, 29]
