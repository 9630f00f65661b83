"""Positions of rows in an order, found by many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.store import materialize

#: ``monotonically_increasing_id`` keeps the row's place in its partition in this many low bits.
_PLACE_BITS = 33


def number_rows(rows: DataFrame, name: str, order: Sequence[Column | str] = ()) -> DataFrame:
    """Add ``name``: each row's position from 0, dense, in ``order`` (in any order if there is none).

    Rows are range-partitioned and sorted by ``order``, and stored with their
    place in their partition; each partition then starts where the ones before
    it end. Only one row per partition is gathered in one task.
    """
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(rows.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", _PLACE_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.col("_at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return (placed.join(F.broadcast(starts), part == F.col("_part"))
            .select(*rows.columns, (F.col("_start") + place).alias(name)))
