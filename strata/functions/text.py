"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that CSV exports use for a missing value. A field equal to one of these,
# exactly and before any trimming, is treated as null.
NULL_TOKENS = (
    "", "None", "NA", "N/A", "n/a", "<NA>", "NULL", "null", "NaN", "nan",
    "-NaN", "-nan", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

# Every character that counts as whitespace when stripping text: the ASCII
# controls tab to carriage return, the file/group/record/unit separators, the
# space, next-line, no-break space, the Ogham space mark, the en quad to hair
# space block, line and paragraph separators, the narrow no-break space, the
# medium mathematical space and the ideographic space.
WHITESPACE = (
    " \t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\xA0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200A"
    "\u2028\u2029\u202F\u205F\u3000"
)


def null_tokens_to_null(col: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the text equals one of ``tokens`` exactly, otherwise the text."""
    return F.when(~col.isin(*tokens), col)


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces included.

    A blank value becomes the empty string; null stays null. Only the edges are
    looked at, which a regular expression cannot do: it would search the whole text.
    """
    return F.btrim(col.cast("string"), F.lit(WHITESPACE))


def is_non_empty(col: Column) -> Column:
    """True when the text is present and has at least one character; never null."""
    return F.coalesce(col.isNotNull() & (F.length(col) > 0), F.lit(False))
