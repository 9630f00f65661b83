"""Incremental silver: merge each landed batch into silver by asset and event time.

Each micro-batch is numbered after all earlier batches (file, then line
order), typed as silver does, deduplicated inside the batch, and merged: a
key already in silver keeps its row, a new key is inserted by its first line.
The inserted rows also feed per-batch partial sums of the monthly measures,
so late rows count in their own event month however late they land.

Every write goes to a partition named by the batch id and replaces it, so a
batch replayed after a failure overwrites its own output instead of adding
to it; readers of batch N only look at batches before N.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.functions import parse_event_timestamp
from strata.operators.dedup import rows_with_ids
from strata.operators.ordinals import file_order_row_id, join_null_safe
from strata.plans.medallion import EVENT_GRAIN, RULE_FLAG, convert_types, first_landed, flag_delay_reason
from strata.session import join_path
from strata.sources.storage import path_exists
from strata.streaming.sources import landed_rows

SILVER_COLUMNS = ["_row_id", "Timestamp", "Asset_ID", "Latitude", "Longitude", "Inventory_Level",
                  "Shipment_Status", "Temperature", "Humidity", "Traffic_Status", "Waiting_Time",
                  "User_Transaction_Amount", "User_Purchase_Frequency", "Logistics_Delay_Reason",
                  "Asset_Utilization", "Demand_Forecast", "Logistics_Delay", RULE_FLAG]


class SilverMerge:
    """``foreachBatch`` step that merges landed batches into an incremental silver table."""

    def __init__(self, root: str, file_col: str = "_landing_file", line_col: str = "_line"):
        self.root = root
        self.file_col = file_col
        self.line_col = line_col

    def path(self, table: str, batch_id: int | None = None) -> str:
        p = join_path(self.root, table)
        return p if batch_id is None else join_path(p, f"batch={batch_id}")

    def _earlier(self, spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
        if not path_exists(spark, self.path(table)):
            return None
        return spark.read.parquet(self.path(table)).where(F.col("batch") < batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier_counts = self._earlier(spark, "row_counts", batch_id)
        offset = 0
        if earlier_counts is not None:
            offset = earlier_counts.agg(F.sum("rows")).first()[0] or 0
        numbered = file_order_row_id(batch, self.file_col, self.line_col)
        numbered = numbered.withColumn("_row_id", F.col("_row_id") + F.lit(offset))
        typed = convert_types(numbered)
        new = first_landed(typed).withColumn("_ym", F.date_format("Timestamp", "yyyyMM"))

        earlier_keys = self._earlier(spark, "keys", batch_id)
        if earlier_keys is not None:
            months = [r[0] for r in batch.select(
                F.date_format(parse_event_timestamp(F.col("Timestamp")), "yyyyMM")).distinct().collect()]
            touched = earlier_keys.where(F.col("_ym").isin(*[m for m in months if m is not None])
                                         | (F.col("_ym").isNull() if None in months else F.lit(False)))
            new = join_null_safe(new, touched.select(*EVENT_GRAIN, "_ym"), [*EVENT_GRAIN, "_ym"], "left_anti")
        kept = flag_delay_reason(rows_with_ids(typed, new, "_row_id"))

        # Stored first; everything else is derived from the stored rows.
        kept.select(*SILVER_COLUMNS).write.mode("overwrite").parquet(self.path("silver", batch_id))
        inserted = self.inserted(spark, batch_id)
        (inserted.select(*EVENT_GRAIN, F.date_format("Timestamp", "yyyyMM").alias("_ym"))
         .write.mode("overwrite").partitionBy("_ym").parquet(self.path("keys", batch_id)))
        partial = inserted.where(F.col("Timestamp").isNotNull()).groupBy(
            F.year("Timestamp").alias("year"), F.month("Timestamp").alias("month")).agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("Waiting_Time").alias("sum_wait"), F.count("Waiting_Time").alias("n_wait"),
            F.sum("Demand_Forecast").alias("sum_demand"), F.count("Demand_Forecast").alias("n_demand"))
        partial.write.mode("overwrite").parquet(self.path("monthly_partials", batch_id))
        # Written last: a batch counts as merged once its row count is stored.
        (spark.range(0, 1, 1, 1).select(F.lit(batch.count()).cast("long").alias("rows"))
         .write.mode("overwrite").parquet(self.path("row_counts", batch_id)))

    def inserted(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch added to silver."""
        return spark.read.parquet(self.path("silver", batch_id))

    def silver(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("silver")).select(*SILVER_COLUMNS)

    def monthly_trend(self, spark: SparkSession) -> DataFrame:
        p = spark.read.parquet(self.path("monthly_partials"))
        return p.groupBy("year", "month").agg(
            F.sum("events").alias("events"),
            (F.sum("sum_wait") / F.sum("n_wait")).alias("avg_wait"),
            (F.sum("sum_demand") / F.sum("n_demand")).alias("avg_demand"),
        )


def start_silver_merge(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    merge: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    files_per_trigger: int | None = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging landed files batch by batch, with a ``SilverMerge`` or a ``StarMerge``.

    Without ``files_per_trigger`` everything that has landed is one batch.
    """
    rows = landed_rows(spark, landing_dir, schema, files_per_trigger)
    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


__all__ = ["SilverMerge", "start_silver_merge"]
