"""One current row per truck, kept while landing files arrive.

Each batch is merged into silver; the events that this adds are compared with
the current rows, and the latest event of each truck stays. An event that
arrives late never replaces a later one.

The table is written anew with every batch, to one of two places in turn, and a
commit record is written last. Readers see the committed copy while the next one
is written, and a batch repeated after a failure starts from the same copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import keep_first
from strata.session import join_path
from strata.sources.layers import write_layer
from strata.sources.storage import path_exists
from strata.streaming.incremental import SILVER_COLUMNS, SilverMerge

LIVE_COLUMNS = ["Asset_ID", *[c for c in SILVER_COLUMNS if c != "Asset_ID" and not c.startswith("_")]]


def latest_events(events: DataFrame) -> DataFrame:
    """The latest event of each truck, whole; events without a truck or a time play no part."""
    dated = events.where("Asset_ID IS NOT NULL AND Timestamp IS NOT NULL").select(*LIVE_COLUMNS)
    return keep_first(dated, ["Asset_ID"], [F.desc("Timestamp")])


class FleetMerge:
    """``foreachBatch`` step that merges landed rows into silver and then into the current rows."""

    def __init__(self, root: str, file_col: str = "_landing_file", line_col: str = "_line"):
        self.silver = SilverMerge(join_path(root, "silver"), file_col, line_col)
        self.root = join_path(root, "fleet")
        self.commits = join_path(self.root, "commits")

    def _copy(self, place: int) -> str:
        return join_path(self.root, f"copy-{place}")

    def _place(self, spark: SparkSession, before: int | None = None) -> int | None:
        """Where the last batch, or the last one before ``before``, left the table."""
        if not path_exists(spark, self.commits):
            return None
        done = spark.read.parquet(self.commits)
        row = (done if before is None else done.where(F.col("batch") < before)).agg(F.max_by("place", "batch")).first()
        return row[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.silver(batch, batch_id)
        spark = batch.sparkSession
        events = self.silver.inserted(spark, batch_id).select(*LIVE_COLUMNS)
        last = self._place(spark, batch_id)
        if last is not None:
            events = events.unionByName(spark.read.parquet(self._copy(last)))
        place = 0 if last is None else 1 - last
        write_layer(latest_events(events), self._copy(place))
        write_layer(spark.createDataFrame([(place,)], "place int"), join_path(self.commits, f"batch={batch_id}"))

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per truck, as of the last committed batch."""
        return spark.read.parquet(self._copy(self._place(spark)))
