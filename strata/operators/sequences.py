"""Steps between consecutive rows of a sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_values(rows: DataFrame, key: str, order: str, span: Column, value: str) -> DataFrame:
    """How often one value follows another in each key's rows, ordered by ``order``: key, before, after, times.

    ``span`` cuts the order into stretches, such as months, each a task of its
    own, so a key with a large share of all rows is spread over many. The step
    from one stretch to the next joins the last value of the former to the
    first of the latter; only those edges are ordered over a key's whole
    sequence. Rows are expected to differ in key and order, and to have no
    null in any of the columns.
    """
    cut = rows.select(key, F.col(order).alias("_at"), F.col(value).alias("after"), span.alias("_span"))
    steps = cut.withColumn("before", F.lag("after").over(Window.partitionBy(key, "_span").orderBy("_at")))
    edges = cut.groupBy(key, "_span").agg(F.min_by("after", "_at").alias("after"), F.max_by("after", "_at").alias("last"))
    edges = edges.withColumn("before", F.lag("last").over(Window.partitionBy(key).orderBy("_span")))
    both = steps.select(key, "before", "after").unionByName(edges.select(key, "before", "after"))
    return both.where("before IS NOT NULL").groupBy(key, "before", "after").agg(F.count(F.lit(1)).alias("times"))
