"""Line parsing for the source files, which are semicolon-delimited Latin-1 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    decode,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
    zip_with,
)

ENCODING = "ISO-8859-1"
SEPARATOR = ";"

# Field values treated as null: the empty string and common spreadsheet and dataframe NA tokens.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = rf'("(?:[^"]++|"")*+"|[^{SEPARATOR}]*+){SEPARATOR}'


def decode_line(line: Column) -> Column:
    return decode(line, ENCODING)


def split_line(line: Column) -> Column:
    """Split a line into raw fields, keeping empty fields and ignoring separators inside quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(SEPARATOR)), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, SEPARATOR)
    )


def count_fields(line: Column) -> Column:
    return size(split_line(line))


def field_names(header: Column) -> Column:
    """Split a header into unquoted field names without normalizing them."""
    return transform(split_line(header), _unquote)


def field_values(fields: Column, names: Column) -> Column:
    """Unquote the fields of a split line and pad them to one per name, using null for missing values."""
    null_tokens = [*MISSING_TOKENS, *(f'"{token}"' for token in MISSING_TOKENS)]
    return zip_with(
        fields, names, lambda field, _: when(~field.isin(null_tokens), _unquote(field))
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.endswith('"') & (field != '"'), unquoted
    ).otherwise(field)
