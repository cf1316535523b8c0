"""Extract the partition ID and row offset from a ``monotonically_increasing_id()`` value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftright

_ROW_OFFSET_BITS = 33


def extract_partition_id(row_id: Column | str) -> Column:
    return shiftright(row_id, _ROW_OFFSET_BITS).cast("int")


def extract_row_offset(row_id: Column | str) -> Column:
    """Return the row's zero-based offset within its partition."""
    return pmod(row_id, lit(2**_ROW_OFFSET_BITS))
