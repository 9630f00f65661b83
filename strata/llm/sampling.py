"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(rows: DataFrame, group: str, key: str, most: int, seed: int = 0) -> DataFrame:
    """At most ``most`` rows of each group with different keys, chosen by a hash of the key.

    Only hashes are ranked; the rows themselves are then picked where they lie
    by comparing with one limit per group, so there should be few groups.
    """
    placed = rows.withColumn("_place", F.xxhash64(key, F.lit(seed)))
    order = Window.partitionBy(group).orderBy("_place")
    limits = (placed.select(group, "_place").distinct()
              .withColumn("_row", F.row_number().over(order)).filter(F.col("_row") <= most)
              .groupBy(group).agg(F.max("_place").alias("_limit")))
    return (placed.join(F.broadcast(limits), group).filter("_place <= _limit").dropDuplicates([group, "_place"])
            .drop("_place", "_limit"))
