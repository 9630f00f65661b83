"""Continuous bronze ingest: append every landed row, exactly once, across restarts.

The file sink keeps a log of committed files next to the data and the query
keeps its progress in the checkpoint folder, so a stopped and restarted query
neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.streaming.sources import batch_time_iso, landed_rows


def start_bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    bronze_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = 100,
    available_now: bool = True,
    file_col: str = "_landing_file",
    line_col: str = "_line",
) -> StreamingQuery:
    """Start appending landed rows to ``bronze_dir``.

    Source columns pass through unchanged; ``_source_file`` is the landing
    file and ``_ingested_at`` the batch's processing time. With
    ``available_now`` the query processes what has landed and stops.
    """
    rows = landed_rows(spark, landing_dir, schema, files_per_trigger)
    source = [f.name for f in schema.fields if f.name not in (file_col, line_col)]
    out = rows.select(*source, F.col(file_col).alias("_source_file"), batch_time_iso().alias("_ingested_at"))
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", bronze_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
