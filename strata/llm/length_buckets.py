"""Packing documents into batches with little padding.

The histogram of document lengths over the whole table is cut into buckets by
dynamic programming, which finds the boundaries with the least padding. Every
batch is filled inside one bucket up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.source_mix import word_count

#: Rows numbered together in one task; each such group leaves at most one short batch.
GROUP_ROWS = 1 << 17


def best_boundaries(lengths: list[int], counts: list[int], n_buckets: int) -> list[int]:
    """Bucket lengths that minimise total padding when each item is padded to its bucket's length.

    ``lengths`` are distinct and ascending; the last one is always a boundary.
    """
    size, n = np.asarray(lengths, dtype=np.float64), len(lengths)
    if n <= n_buckets:
        return list(lengths)
    rows = np.concatenate([[0.0], np.cumsum(np.asarray(counts, dtype=np.float64))])
    words = np.concatenate([[0.0], np.cumsum(size * counts)])
    # cost[j]: least padding of the first j lengths with the buckets used so far
    cost = np.concatenate([[0.0], size * rows[1:] - words[1:]])
    choices = []
    for _ in range(n_buckets - 1):
        better, choice = np.zeros(n + 1), np.zeros(n + 1, dtype=np.int64)
        for j in range(1, n + 1):
            total = cost[:j] + size[j - 1] * (rows[j] - rows[:j]) - (words[j] - words[:j])
            choice[j] = total.argmin()
            better[j] = total[choice[j]]
        cost = better
        choices.append(choice)
    ends, j = [], n
    for choice in reversed(choices):
        ends.append(int(lengths[j - 1]))
        j = choice[j]
        if j == 0:
            break
    if j:
        ends.append(int(lengths[j - 1]))
    return sorted(ends)


def pack_documents(docs: DataFrame, max_length: int = 4096, n_buckets: int = 12, token_budget: int = 65536,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document with the batch and padded length it is packed into.

    A document longer than ``max_length`` words is cut into pieces of that
    length and a rest, so no word is lost; documents without words have
    nothing to pack and give no row. Columns: id, piece (from 0), start (first
    word), length, bucket_length, batch (unique name) and slot (place in the
    batch). A batch holds at most token_budget words, padding included.
    """
    if token_budget < max_length:
        raise ValueError("token_budget must hold at least one piece of max_length")
    size = word_count(F.col(text_col))
    pieces = (
        docs.select(F.col(id_col), size.alias("_size")).filter("_size > 0")
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("_size") - 1) / max_length).cast("int"))))
        .withColumn("start", F.col("piece").cast("long") * max_length)
        .withColumn("length", F.least(F.col("_size") - F.col("start"), F.lit(max_length)).cast("int"))
        .drop("_size")
    )
    # At most max_length rows, however large the table is.
    histogram = sorted((r["length"], r["count"]) for r in pieces.groupBy("length").count().collect())
    if not histogram:
        return pieces.select(id_col, "piece", "start", "length", F.lit(0).alias("bucket_length"),
                             F.lit("").alias("batch"), F.lit(0).alias("slot"))
    ends = best_boundaries([n for n, _ in histogram], [c for _, c in histogram], n_buckets)
    bucket = F.lit(ends[-1])
    groups = F.lit(1)
    for i in reversed(range(len(ends))):
        held = sum(c for n, c in histogram if n <= ends[i] and (i == 0 or n > ends[i - 1]))
        here = F.col("length") <= ends[i]
        bucket = F.when(here, ends[i]).otherwise(bucket)
        groups = F.when(here, -(-held // GROUP_ROWS)).otherwise(groups)
    place = F.xxhash64(id_col, "piece")
    in_group = Window.partitionBy("bucket_length", "_group").orderBy("_place", id_col, "piece")
    row = F.row_number().over(in_group) - 1
    capacity = F.floor(F.lit(token_budget) / F.col("bucket_length")).cast("int")
    return (
        pieces.withColumn("bucket_length", bucket)
        .withColumn("_place", place)
        .withColumn("_group", F.pmod(F.col("_place"), groups))
        .withColumn("_row", row)
        .select(id_col, "piece", "start", "length", "bucket_length",
                F.concat_ws("-", "bucket_length", "_group", F.floor(F.col("_row") / capacity)).alias("batch"),
                (F.col("_row") % capacity).cast("int").alias("slot"))
    )
