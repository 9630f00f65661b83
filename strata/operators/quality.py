"""Data-quality flags, reports and referential checks. Nothing here drops or changes a value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import is_non_empty
from strata.operators.stats import fence_map, iqr_fences, outside


def reason_without_delay(delay: Column, reason: Column) -> Column:
    """True for an undelayed row that still carries a non-empty reason; never null."""
    return F.coalesce(~delay & is_non_empty(reason), F.lit(False))


def flag_rule(df: DataFrame, flag_col: str, rule: Column) -> DataFrame:
    """Add a boolean column that marks the rows breaking an expected rule."""
    return df.withColumn(flag_col, F.coalesce(rule, F.lit(False)))


def flag_iqr_outliers(df: DataFrame, columns: Sequence[str], prefix: str = "_dq_outlier_",
                      k: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """Add ``<prefix><col>`` flags: true strictly outside the k·IQR fences.

    Fences come from exact quartiles over the non-null values; a null value is
    never an outlier. Returns the flagged frame and the fences table.
    """
    present = [c for c in columns if c in df.columns]
    fences = iqr_fences(df, present, k)
    fmap = fence_map(fences)
    flags = {f"{prefix}{c}": outside(F.col(c), *fmap.get(c, (None, None))) for c in present}
    return df.withColumns(flags), fences


def orphan_count(fact: DataFrame, key: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose non-null key is absent from the dimension, as a one-row count."""
    dim_key = dim_key or key
    keys = dim.select(F.col(dim_key).alias(key)).distinct()
    return (fact.select(key).where(F.col(key).isNotNull())
            .join(keys, key, "left_anti").agg(F.count(F.lit(1)).cast("long").alias("count")))


def repeated_keys(dim: DataFrame, key: str) -> DataFrame:
    """Number of key values held by more than one row, as a one-row count."""
    return (dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            .agg(F.count(F.lit(1)).cast("long").alias("count")))
