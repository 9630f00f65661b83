"""Column expressions shared by the jobs: all built from ``pyspark.sql.functions``."""

from strata.functions.numeric import flag_from_int, nan_to_null
from strata.functions.temporal import (
    calendar_parts,
    combine_date_time,
    parse_dayfirst_date,
    parse_event_timestamp,
    weekday_name,
    is_weekend,
)
from strata.functions.text import (
    NULL_TOKENS,
    is_non_empty,
    null_tokens_to_null,
    strip_whitespace,
)

__all__ = [
    "NULL_TOKENS",
    "calendar_parts",
    "combine_date_time",
    "flag_from_int",
    "is_non_empty",
    "is_weekend",
    "nan_to_null",
    "null_tokens_to_null",
    "parse_dayfirst_date",
    "parse_event_timestamp",
    "strip_whitespace",
    "weekday_name",
]
