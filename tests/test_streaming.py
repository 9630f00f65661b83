"""Streaming jobs on small made-up landing files: restart and replay safety."""

import os
import tempfile

from pyspark.sql import functions as F

from strata.streaming.bronze_stream import start_bronze_stream
from strata.streaming.incremental import SilverMerge, start_silver_merge
from strata.streaming.star import StarMerge

SCHEMA = ("_landing_file string, _line long, Timestamp string, Asset_ID string, Latitude double, "
          "Longitude double, Inventory_Level double, Shipment_Status string, Temperature double, "
          "Humidity double, Traffic_Status string, Waiting_Time double, User_Transaction_Amount double, "
          "User_Purchase_Frequency double, Logistics_Delay_Reason string, Asset_Utilization double, "
          "Demand_Forecast double, Logistics_Delay long")


def _row(f, line, ts, asset, wait, reason="None", delay=0):
    # Made-up shipment event for the test.
    return (f, line, ts, asset, 1.0, 2.0, 3.0, "Delivered", 20.0, 50.0, "Clear", wait, 10.0, 1.0,
            reason, 80.0, 100.0, delay)


FILE_A = [_row("a.csv", 2, "2024-01-05 08:00:00", "T1", 10.0), _row("a.csv", 3, "bad", "T2", 20.0),
          _row("a.csv", 4, "2024-01-05 08:00:00", "T1", 99.0)]
FILE_B = [_row("b.csv", 2, "2024-01-05 08:00:00", "T1", 50.0),  # re-sent: same asset and time
          _row("b.csv", 3, "2023-09-20 10:00:00", "T3", 30.0),  # lands months late
          _row("b.csv", 4, "nonsense", "T2", 40.0)]              # null time again for T2


def _land(spark, folder, name, rows, mtime):
    """Write rows as one Parquet file ``<folder>/<name>.parquet`` with a given arrival time."""
    staging = tempfile.mkdtemp(prefix="strata-stage-")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "out"))
    part = [f for f in os.listdir(os.path.join(staging, "out")) if f.endswith(".parquet")][0]
    target = os.path.join(folder, f"{name}.parquet")
    os.replace(os.path.join(staging, "out", part), target)
    os.utime(target, (mtime, mtime))


def test_silver_merge_survives_restart_and_replay(spark):
    root = tempfile.mkdtemp(prefix="strata-stream-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    merge = SilverMerge(os.path.join(root, "tables"))
    ckpt = os.path.join(root, "checkpoint")
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, "a", FILE_A, 1_700_000_000)
    start_silver_merge(spark, landing, schema, merge, ckpt, files_per_trigger=1).awaitTermination()
    _land(spark, landing, "b", FILE_B, 1_700_000_100)
    start_silver_merge(spark, landing, schema, merge, ckpt, files_per_trigger=1).awaitTermination()

    rows = merge.silver(spark).orderBy("_row_id").collect()
    assert [(r["_row_id"], r["Asset_ID"], r["Waiting_Time"]) for r in rows] == [
        (1, "T1", 10.0), (2, "T2", 20.0), (5, "T3", 30.0)]
    monthly = {(r["year"], r["month"]): (r["events"], r["avg_wait"]) for r in merge.monthly_trend(spark).collect()}
    assert monthly == {(2024, 1): (1, 10.0), (2023, 9): (1, 30.0)}

    # Replaying a batch (as after a failure before its commit) changes nothing.
    batch = spark.createDataFrame(FILE_B, SCHEMA)
    merge(batch, 1)
    assert merge.silver(spark).count() == 3
    assert sum(r["events"] for r in merge.monthly_trend(spark).collect()) == 2


def test_bronze_stream_appends_each_row_once(spark):
    root = tempfile.mkdtemp(prefix="strata-stream-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    bronze, ckpt = os.path.join(root, "bronze"), os.path.join(root, "checkpoint")
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, "a", FILE_A, 1_700_000_000)
    start_bronze_stream(spark, landing, schema, bronze, ckpt, files_per_trigger=1).awaitTermination()
    start_bronze_stream(spark, landing, schema, bronze, ckpt, files_per_trigger=1).awaitTermination()
    _land(spark, landing, "b", FILE_B, 1_700_000_100)
    start_bronze_stream(spark, landing, schema, bronze, ckpt, files_per_trigger=1).awaitTermination()
    out = spark.read.parquet(bronze)
    assert out.count() == 6
    assert sorted(r[0] for r in out.groupBy("_source_file").count().select("count").collect()) == [3, 3]
    assert out.where(F.col("_ingested_at").endswith("+00:00")).count() == 6


def test_star_keeps_its_keys_over_restarts_and_replays(spark):
    root = "file://" + tempfile.mkdtemp(prefix="strata-stream-test-")
    landing, ckpt, star = f"{root}/landing", f"{root}/checkpoint", StarMerge(f"{root}/tables")
    schema = spark.createDataFrame([], SCHEMA).schema
    batches = [FILE_A, FILE_B]

    def facts():
        keys = star.table(spark, "fact_envio_evento").orderBy("_row_id")
        return [tuple(r) for r in keys.select("_row_id", "time_id", "asset_key", "delay_key", "Waiting_Time").collect()]

    def assets():
        return {r["Asset_ID"]: r["asset_key"] for r in star.table(spark, "dim_activo").collect()}

    spark.createDataFrame(batches[0], SCHEMA).write.mode("append").parquet(landing)
    start_silver_merge(spark, landing, schema, star, ckpt, None).awaitTermination()
    first = [(1, 1, 1, 1, 10.0), (2, None, 2, 1, 20.0)]
    assert facts() == first and assets() == {"T1": 1, "T2": 2}

    spark.createDataFrame(batches[1], SCHEMA).write.mode("append").parquet(landing)
    start_silver_merge(spark, landing, schema, star, ckpt, None).awaitTermination()
    both = [*first, (5, 2, 3, 1, 30.0)]
    assert facts() == both and assets() == {"T1": 1, "T2": 2, "T3": 3}

    # A batch repeated after a failure replaces its own rows.
    star(spark.createDataFrame(batches[1], SCHEMA), 1)
    assert facts() == both and assets() == {"T1": 1, "T2": 2, "T3": 3}

    # Until a batch has its commit record, readers see the star as it was before.
    late = StarMerge(f"{root}/tables")
    late.path = lambda table, batch_id=None: (
        f"{root}/elsewhere" if (table, batch_id) == ("commits", 2) else StarMerge.path(late, table, batch_id))
    late(spark.createDataFrame([_row("c.csv", 2, "2024-03-01 08:00:00", "T9", 5.0)], SCHEMA), 2)
    assert facts() == both and "T9" not in assets()
