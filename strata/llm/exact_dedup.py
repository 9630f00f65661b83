"""Exact duplicate texts, with frequent texts handled apart from the rest.

A Misra-Gries summary finds the digests that hold a large share of all rows.
Their winners are verified by a map-side combined count and broadcast, so rows
of frequent texts are resolved where they lie. All other digests are grouped
by an ordinary shuffle, in which no key is large.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.store import materialize

#: Counters of a frequency summary; also bounds the broadcast table.
COUNTERS = 1000


def normalized_digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space (null counts as empty)."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")
    return F.unhex(F.sha2(bare, 256))


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Every digest held by at least 2 / (counters + 1) of all rows, and few others.

    Each task keeps a Misra-Gries summary; the summed estimates fall short of
    the true counts by at most rows / (counters + 1), so at most counters + 1
    digests pass the filter.
    """

    def summarize(batches):
        kept: dict[bytes, int] = {}
        for batch in batches:
            for entry in pc.value_counts(batch.column(0)):
                key = entry["values"].as_py()
                kept[key] = kept.get(key, 0) + entry["counts"].as_py()
            if len(kept) > counters:
                cut = sorted(kept.values(), reverse=True)[counters]
                kept = {k: v - cut for k, v in kept.items() if v > cut}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(kept), pa.binary()), pa.array(list(kept.values()), pa.int64())], ["digest", "n"])

    rows = digests.count()
    return (
        digests.select("digest").mapInArrow(summarize, "digest binary, n long")
        .groupBy("digest").agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= rows / (counters + 1))
        .select("digest")
    )


def _winners(digests: DataFrame) -> DataFrame:
    """Size and kept row of each group: longest text first, then smallest id, missing ids last."""
    best = F.min(F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id"), F.col("row")))
    return digests.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they match after all ASCII white space is deleted;
    a null text counts as empty, so null, empty and blank texts are copies of
    each other. Exactly one row of each group is kept: the one with most
    characters, then the smallest id; of fully repeated rows, any one. An
    empty table gives an empty result. Other columns are ignored.
    """
    digests = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            normalized_digest(F.col(text_col)).alias("digest"),
            F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
            F.monotonically_increasing_id().alias("row"),
        ), "digests")
    frequent = frequent_digests(digests)
    winners = F.broadcast(materialize(_winners(digests.join(F.broadcast(frequent), "digest")), "frequent-texts"))
    rest = digests.join(winners, "digest", "left_anti")
    resolved = digests.join(winners, "digest").unionByName(rest.join(_winners(rest), "digest"))
    return resolved.select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The kept document of each group of equal texts, with all its columns.

    Exactly one row of each group stays, also if it has no id or is repeated in full.
    """
    winner = F.col(id_col).eqNullSafe(F.col("keep_id"))
    kept = materialize(mark_copies(docs, id_col, text_col).groupBy(F.col("text_sha256").alias("_kept")).agg(
        F.first("keep_id").alias("_keep_id"), F.count_if(winner).alias("_twins")), "kept-texts")
    digest = F.lower(F.hex(normalized_digest(F.col(text_col))))
    # Both columns are keys of the join, so neither a frequent text nor missing ids gather in one task.
    rows = docs.withColumn("_digest", digest).join(
        kept, (F.col("_digest") == F.col("_kept")) & F.col(id_col).eqNullSafe(F.col("_keep_id")))
    if not kept.filter("_twins > 1").isEmpty():
        rows = rows.filter("_twins = 1").unionByName(rows.filter("_twins > 1").dropDuplicates(["_digest"]))
    return rows.select(docs.columns)
