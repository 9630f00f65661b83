"""Numeric cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """Floating NaN becomes null, so that every aggregate skips it."""
    return F.nanvl(col, F.lit(None).cast("double"))


def flag_from_int(col: Column, null_as: bool = True) -> Column:
    """0 is false and any other number true; a missing number is ``null_as``.

    Exports that hold a 0/1 delay indicator treat anything but an explicit 0
    as set, a missing value included, which is the default here.
    """
    flag = col != 0
    if null_as is None:
        return flag
    return F.coalesce(flag, F.lit(bool(null_as)))
