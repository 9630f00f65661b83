"""Small relational helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, columns: Sequence[str], drop_nulls: bool = False) -> DataFrame:
    """Distinct combinations of ``columns``; with ``drop_nulls`` rows holding a null are left out."""
    out = df.select(*columns)
    if drop_nulls:
        out = out.dropna(subset=list(columns))
    return out.distinct()


def recode_values(col: Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values by the mapping; any other value, null included, stays."""
    expr = F
    for old, new in mapping.items():
        expr = expr.when(col == F.lit(old), F.lit(new))
    return expr.otherwise(col) if mapping else col


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; each task keeps its own best k before one merge."""
    return df.orderBy(*order).limit(k)
