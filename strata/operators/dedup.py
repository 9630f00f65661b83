"""Keep-first deduplication, and picking rows by their ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_root

# Words of 64 ids that are sent to every task at most.
BROADCAST_MAX_WORDS = 1 << 22


def keep_first(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Of rows equal in ``key_cols`` (null equals null), keep the first by ``order_cols``.

    Spark plans this as a group limit: each task keeps only the first row per
    key before the shuffle, so a key repeated on a large share of rows sends
    at most one row per task across the network.
    """
    w = Window.partitionBy(*key_cols).orderBy(*order_cols)
    return df.withColumn("_keep_rank", F.row_number().over(w)).where("_keep_rank = 1").drop("_keep_rank")


def rows_with_ids(df: DataFrame, ids: DataFrame, id_col: str,
                  broadcast_max: int = BROADCAST_MAX_WORDS) -> DataFrame:
    """The rows of ``df`` whose ``id_col`` occurs in ``ids``; whole rows stay in the task that reads them.

    Ids should be dense, like row numbers: they are packed into words of 64 ids,
    one bit for each, which are sent to every task. Only with more than
    ``broadcast_max`` words is the join left to Spark.
    """
    shared_root(df.sparkSession)
    word, place = F.shiftright(F.col(id_col).cast("long"), 6), F.pmod(F.col(id_col), F.lit(64)).cast("int")
    marks = (ids.select(word.alias("_word"), place.alias("_place")).groupBy("_word")
             .agg(F.bit_or(F.expr("shiftleft(1L, _place)")).alias("_marks")).checkpoint())
    if marks.count() <= broadcast_max:
        marks = F.broadcast(marks)
    return df.join(marks, word == F.col("_word")).where(F.getbit("_marks", place) == 1).select(*df.columns)
