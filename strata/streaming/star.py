"""The gold star kept up to date while files land.

Each batch is merged into silver; the rows that this adds then extend the
star. Members new to a dimension get the keys after its last one, so a key
once given never changes, and the fact rows look their keys up in the
dimensions as they now stand.

All tables of a batch are stored under its id, and a commit record is written
last. Readers see only committed batches, so the fact and the dimensions
always fit together, and a batch repeated after a failure replaces what it
had written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.medallion import DIMENSIONS, FACT, build_dimensions, build_fact
from strata.session import join_path
from strata.sources.layers import write_layer, write_layer_counted
from strata.sources.storage import path_exists
from strata.streaming.incremental import SilverMerge

_COMMITS = "commits"


def _in_months(months: list[tuple[int, int]]) -> Column:
    """Condition on the time dimension that Parquet statistics can answer for whole files."""
    by_year = {year: [m for y, m in months if y == year] for year, _ in months}
    return reduce(lambda a, b: a | b, [(F.col("year") == y) & F.col("month").isin(ms) for y, ms in by_year.items()], F.lit(False))


class StarMerge:
    """``foreachBatch`` step that merges landed rows into silver and then into the star."""

    def __init__(self, root: str, file_col: str = "_landing_file", line_col: str = "_line"):
        self.silver = SilverMerge(join_path(root, "silver"), file_col, line_col)
        self.root = join_path(root, "gold")

    def path(self, table: str, batch_id: int | None = None) -> str:
        p = join_path(self.root, table)
        return p if batch_id is None else join_path(p, f"batch={batch_id}")

    def _sizes(self, spark: SparkSession, before: int) -> dict[str, int]:
        """Rows of each dimension after the batches before ``before``."""
        if not path_exists(spark, self.path(_COMMITS)):
            return {}
        added = spark.read.parquet(self.path(_COMMITS)).where(F.col("batch") < before)
        row = added.agg(*[F.sum(t).alias(t) for t in DIMENSIONS]).first()
        return {t: row[t] or 0 for t in DIMENSIONS}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.silver(batch, batch_id)
        spark = batch.sparkSession
        rows = self.silver.inserted(spark, batch_id)
        months = rows.where("Timestamp IS NOT NULL").select(F.year("Timestamp"), F.month("Timestamp")).distinct().collect()
        touched = _in_months([tuple(m) for m in months])

        def stored(table: str, last: int) -> DataFrame:
            members = spark.read.parquet(self.path(table)).where(F.col("batch") <= last).drop("batch")
            return members.where(touched) if table == "dim_tiempo" else members

        sizes = self._sizes(spark, batch_id)
        known = {t: stored(t, batch_id - 1) for t in DIMENSIONS} if any(sizes.values()) else None
        added = {t: write_layer_counted(new, self.path(t, batch_id))
                 for t, new in build_dimensions(rows, known, sizes).items()}
        now = {t: sizes.get(t, 0) + n for t, n in added.items()}
        fact = build_fact(rows, {t: stored(t, batch_id) for t in DIMENSIONS}, now)
        added[FACT] = write_layer_counted(fact, self.path(FACT, batch_id))
        write_layer(spark.createDataFrame([tuple(added.values())], [*added]), self.path(_COMMITS, batch_id))

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """A dimension or the fact, as of the last committed batch."""
        last = spark.read.parquet(self.path(_COMMITS)).agg(F.max("batch")).first()[0]
        return spark.read.parquet(self.path(name)).where(F.col("batch") <= last).drop("batch")
