"""Streaming reads of landed shipment files and batch-time lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def landed_rows(spark: SparkSession, landing_dir: str, schema: StructType,
                files_per_trigger: int | None = 100) -> DataFrame:
    """Rows of Parquet files as they land in ``landing_dir``, oldest file first.

    Without ``files_per_trigger`` everything that has landed is one batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def batch_time_iso() -> Column:
    """The processing time of the current batch as ISO-8601 UTC text."""
    utc = F.convert_timezone(None, F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz"))
    return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
