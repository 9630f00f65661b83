"""Date and time expressions. All timestamps are zone-less (``timestamp_ntz``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import strip_whitespace

# An event time is a date, a space or "T", then hours and minutes with
# optional seconds. Anything else (day-first text, words, bare years) is not
# an event time.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?$"


def parse_event_timestamp(col: Column) -> Column:
    """Lenient parse of event-time text: an unparseable or impossible value is null.

    The text is stripped of whitespace first. The cast itself rejects
    impossible dates and hours, the pattern rejects every other layout.
    """
    text = strip_whitespace(col)
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_dayfirst_date(col: Column, strict: bool = True) -> Column:
    """Day-first date text (``d/M/yyyy``, with ``-`` accepted as separator).

    With ``strict`` (the default) a value that does not parse fails the job
    instead of silently becoming null.
    """
    text = F.replace(col, F.lit("-"), F.lit("/"))
    parsed = F.try_to_date(text, "d/M/yyyy")
    if not strict:
        return parsed
    # Fails the job whatever the session's ANSI setting is.
    failure = F.when(text.isNotNull(), F.raise_error(F.concat(F.lit("Unparseable day-first date: "), col)))
    return F.coalesce(parsed, failure.cast("date"))


def combine_date_time(date_col: Column, time_col: Column) -> Column:
    """Timestamp of a date at a ``HH:mm:ss`` time of day; null if either is null
    or the time does not parse, whatever the session's ANSI setting."""
    text = F.concat(F.date_format(date_col, "yyyy-MM-dd"), F.lit(" "), time_col)
    return F.when(time_col.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"), text.try_cast("timestamp_ntz"))


def weekday_name(col: Column) -> Column:
    """Full English day name, Monday to Sunday."""
    return F.date_format(col, "EEEE")


def is_weekend(col: Column) -> Column:
    """True on Saturday and Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(col) >= 5


def calendar_parts(col: Column) -> dict[str, Column]:
    """Calendar attributes of a zone-less timestamp, as named columns."""
    return {
        "date": F.to_date(col),
        "year": F.year(col),
        "month": F.month(col),
        "day": F.dayofmonth(col),
        "hour": F.hour(col),
        "weekday": weekday_name(col),
        "is_weekend": is_weekend(col),
    }
