"""Many-to-one lookups from facts to dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast explicitly only when it is known to have at most
# this many rows and bytes of text; otherwise Spark decides from measured sizes.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_TEXT = 128 << 20
# Number of tasks over which fact rows with a missing key are spread.
NULL_KEY_SPREAD = 256
# Fact rows with one key that a task handles when the lookup is by hash.
ROWS_PER_TASK = 1_000_000


def _is_small(dim: DataFrame, rows: int | None, max_rows: int) -> bool:
    """Whether a dimension may be broadcast: few rows, and little text in them."""
    if rows is None or rows > max_rows:
        return False
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)).cast("long") for f in dim.schema if f.dataType.typeName() == "string"]
    return not texts or (dim.agg(F.sum(reduce(lambda a, b: a + b, texts))).first()[0] or 0) <= BROADCAST_MAX_TEXT


def _row_hash(fact: DataFrame) -> Column:
    """A hash that tells rows apart; of the row id alone when there is one, so that no other column must be read."""
    return F.xxhash64(*[F.col(c) for c in ([c for c in ("_row_id",) if c in fact.columns] or fact.columns)])


def lookup_by_hash(fact: DataFrame, dim: DataFrame, keys: Sequence[str],
                   rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Left join of ``fact`` to ``dim`` on long or heavily repeated ``keys``; null matches null.

    Rows are shuffled and sorted by a 64-bit hash of the keys, and the keys
    themselves are compared at the end, so two keys with one hash are told
    apart. A key with more than ``rows_per_task`` fact rows is split over
    several tasks, each with its own copy of the dimension row. ``dim`` has one
    row per key.
    """
    keyed = fact.withColumn("_digest", F.xxhash64(*keys))
    # At most one row for every rows_per_task rows of the fact.
    crowded = F.broadcast(keyed.groupBy("_digest")
                          .agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_task)).cast("int").alias("_parts"))
                          .where("_parts > 1"))
    parts = F.coalesce("_parts", F.lit(1))
    members = (dim.groupBy(F.xxhash64(*keys).alias("_digest")).agg(F.collect_list(F.struct(*dim.columns)).alias("_members"))
               .join(crowded, "_digest", "left")
               .select("_digest", "_members", F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part")))
    spread = keyed.join(crowded, "_digest", "left").withColumn("_part", F.pmod(_row_hash(fact), parts).cast("int"))
    same = F.filter("_members", lambda m: reduce(lambda a, b: a & b, [m[k].eqNullSafe(F.col(k)) for k in keys]))
    found = spread.join(members, ["_digest", "_part"], "left").withColumn("_found", F.get(same, F.lit(0)))
    return found.select(*fact.columns, *[F.col("_found")[c].alias(c) for c in dim.columns if c not in keys])


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
    dim_rows: int | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left join of ``fact`` to ``dim`` on ``keys``; every fact row stays.

    With ``null_safe`` a null key matches a null key in the dimension;
    otherwise a null key finds nothing. When the caller knows the dimension's
    row count (``dim_rows``) and it is small, the dimension is broadcast; a
    null-safe lookup in a known large one goes by hash (``lookup_by_hash``).
    Otherwise the join is left to Spark, which broadcasts only sides whose
    measured size is under its threshold; in a shuffled join, rows with a
    missing key are spread over many tasks by a salt derived from the row
    itself, so a mass of missing keys cannot pile up in one task.
    """
    keys = list(keys)
    if _is_small(dim, dim_rows, broadcast_max_rows):
        dim = F.broadcast(dim)
        if not null_safe:
            return fact.join(dim, keys, "left")
    elif null_safe and dim_rows is not None:
        return lookup_by_hash(fact, dim, keys)
    if null_safe:
        extra = [c for c in dim.columns if c not in keys]
        r = dim.select(*[F.col(k).alias(f"_dim_{k}") for k in keys], *extra)
        cond = reduce(lambda a, b: a & b, [fact[k].eqNullSafe(r[f"_dim_{k}"]) for k in keys])
        return fact.join(r, cond, "left").drop(*[f"_dim_{k}" for k in keys])
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    salt = F.when(present, F.lit(0).cast("long")).otherwise(F.pmod(_row_hash(fact), F.lit(NULL_KEY_SPREAD)))
    salted = fact.withColumn("_null_salt", salt)
    # Always 0, but not a constant to the optimizer, which would otherwise drop the salt from the hash.
    zero = F.pmod(F.xxhash64(*keys), F.lit(1))
    return salted.join(dim.withColumn("_null_salt", zero), [*keys, "_null_salt"], "left").drop("_null_salt")
