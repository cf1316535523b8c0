"""Look up fields of a parsed record by normalized name. If names collide, the last field is used."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    find_in_set,
    get,
    lit,
    lower,
    map_keys,
    map_values,
    replace,
    reverse,
    size,
    transform,
    when,
)

from milepost.functions.text import normalize_name


def build_field_index(record: Column) -> Column:
    """Build a comma-separated list of a record's normalized field names, in reverse order, for ``find_in_set``.

    ``find_in_set`` is much faster than an array or map lookup. In most records the names contain only
    letters, digits and underscores, so a fast path normalizes them in a single operation.
    """
    reversed_names = reverse(map_keys(record))
    normalized = transform(
        reversed_names, lambda name: replace(normalize_name(name), lit(","), lit(";"))
    )
    only_word_chars = concat_ws("", map_keys(record)).rlike(r"\A\w*\z")
    return when(only_word_chars, lower(concat_ws(",", reversed_names))).otherwise(
        concat_ws(",", normalized)
    )


def has_field(field_index: Column, name: str) -> Column:
    """Return whether a :func:`build_field_index` result contains the field, even if its value is null."""
    return find_in_set(lit(name), field_index) > 0


def get_raw_field(record: Column, field_index: Column, name: str) -> Column:
    """Return a field's raw string value, or null if the field is null or missing."""
    return get(map_values(record), size(record) - find_in_set(lit(name), field_index))
