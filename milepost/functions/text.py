"""String cleaning and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    java_method,
    lit,
    lower,
    regexp_replace,
    replace,
    substring,
    trim,
    upper,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# String representations of missing values produced by upstream tools.
BLANK_TEXTS = ("", "nan", "None")


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column) -> Column:
    return when(~text.isin(*BLANK_TEXTS), text)


def normalize_name(name: Column) -> Column:
    """Normalize a field name, e.g. `` Data Inversa `` to ``data_inversa``."""
    return replace(strip(lower(name)), lit(" "), lit("_"))


def normalize_state_code(text: Column) -> Column:
    """Return the first two characters of a trimmed string in uppercase, without validating the state code."""
    return blank_to_null(strip(substring(upper(text), 1, 2)))


def normalize_spelling(text: Column) -> Column:
    """Remove accents, lowercase and collapse whitespace so that variants of a name compare equal.

    Spark has no Unicode normalization function, so that step calls its bundled ICU library.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    unaccented = regexp_replace(
        when(text.isNotNull(), decomposed), r"[\u0300-\u036f]", ""
    )
    return trim(regexp_replace(lower(unaccented), f"[{WHITE_SPACE}]+", " "))
