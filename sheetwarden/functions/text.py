"""Whitespace and case normalization for manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetwarden.functions.columns import as_column

# All characters with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_to_null(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; return null if the result is empty."""
    text = as_column(text)
    # Fast path: most cells start and end in visible ASCII, which is far cheaper to check than
    # trimming. Unlike the last character, the last byte can be read without scanning the string.
    last_byte = F.substring(text.cast("string").cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(is_trimmed, text).when(trimmed != "", trimmed)


def folded(text: Column | str) -> Column:
    """Strip and lowercase `text` for case-insensitive name matching; null if blank."""
    return F.lower(strip_to_null(text))


def fill_null(text: Column | str, placeholder: str = "") -> Column:
    """Replace nulls in `text` with `placeholder`."""
    return F.coalesce(text, F.lit(placeholder))
