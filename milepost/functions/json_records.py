"""Lossless JSON parsing and serialization for flat records.

``from_json`` alone is not enough for an audit trail: it reformats numbers (``200000257.0`` becomes
``2.00000257E8``) and ignores trailing content after the first value. ``to_json`` on a map fails for
headers with duplicate field names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    map_from_arrays,
    regexp_replace,
    repeat,
    replace,
    size,
    to_json,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RECORD_SCHEMA = "map<string,string>"

# Input is parsed as ``[<text>,<sentinel>]``. The sentinel is the second and last parsed element
# only if the input is exactly one complete JSON value.
_END_SENTINEL = "end of the enclosed text"
_END_SENTINEL_RECORD = f'{{"{_END_SENTINEL}":""}}'

# Suffix that makes duplicate field names unique as map keys. Unicode reserves this code point for internal use.
_DUPLICATE_KEY_MARKER = "\uffff"

# Cheap prefilter for numbers that parsing might reformat. Values like 716 and 716.0 round-trip unchanged.
_LOSSY_NUMBER_PREFILTER = r":\s*+(?:-0|-?+(?!\d{1,7}\.0[^\deE])\d++[.eE])"
# Skips strings and plain integers, and captures the next remaining number.
_NEXT_LOSSY_NUMBER_PATTERN = (
    r'\G((?>"(?>[^"\\]+|\\.)*+"|[^"\d-]+|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"
)


def make_unique_json_keys(names: Column) -> Column:
    """Convert field names to unique map keys for :func:`record_to_json` by suffixing duplicates."""

    def make_unique_key(name: Column, index: Column) -> Column:
        suffixed_name = concat(name, repeat(lit(_DUPLICATE_KEY_MARKER), index))
        return when(array_position(names, name) > index, name).otherwise(suffixed_name)

    return transform(names, make_unique_key)


def record_to_json(keys: Column, values: Column) -> Column:
    """Serialize parallel key and value arrays as a JSON object, preserving order, nulls and duplicate names."""
    return replace(to_json(map_from_arrays(keys, values)), lit(_DUPLICATE_KEY_MARKER))


def parse_record(text: Column) -> Column:
    """Parse a JSON object into a map that preserves each value's original text. Return null for other input."""
    parsed = _parse_with_sentinel(
        _quote_numbers(text), _RECORD_SCHEMA, _END_SENTINEL_RECORD
    )
    return _get_first_if_valid(
        parsed, lambda _, sentinel: sentinel[_END_SENTINEL].isNotNull()
    )


def parse_records(text: Column) -> Column:
    """Parse a JSON array of objects into maps, as in :func:`parse_record`. Return null for other input."""
    parsed = _parse_with_sentinel(
        _quote_numbers(text), f"array<{_RECORD_SCHEMA}>", f"[{_END_SENTINEL_RECORD}]"
    )
    return _get_first_if_valid(
        parsed,
        lambda records, sentinels: get(sentinels, 0)[_END_SENTINEL].isNotNull()
        & ~exists(records, isnull),
    )


def is_json(text: Column) -> Column:
    """Return whether the string is exactly one standard JSON value."""
    return F.slice(
        _parse_with_sentinel(text, "string", f'"{_END_SENTINEL}"'), 2, 2
    ).eqNullSafe(lit([_END_SENTINEL]))


def _quote_numbers(text: Column) -> Column:
    quoted = regexp_replace(text, _NEXT_LOSSY_NUMBER_PATTERN, '$1"$2"')
    return when(text.rlike(_LOSSY_NUMBER_PREFILTER), quoted).otherwise(text)


def _parse_with_sentinel(text: Column, schema: str, sentinel: str) -> Column:
    return from_json(
        concat(lit("["), text, lit(f",{sentinel}]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )


def _get_first_if_valid(
    parsed: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the first element if the array has exactly two elements and they satisfy ``predicate``, else null."""
    # Unlike transform, filter passes the element through without copying it.
    valid_pairs = F.filter(
        array(parsed), lambda pair: when(size(pair) == 2, predicate(pair[0], pair[1]))
    )
    return get(valid_pairs, 0)[0]
