"""Pagination cursors: a key's decimal digits encoded as padded URL-safe base64, e.g. 50 becomes ``NTA=``.

Encoding and decoding are available as Python functions for a single request and as column expressions
for a table of requests. Digits never encode to ``+`` or ``/``, so standard base64 is URL-safe here.
"""

from __future__ import annotations

import base64
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import decode, unbase64, when

_PADDED_BASE64 = (
    r"(?:[A-Za-z0-9]{4}){0,5}[A-Za-z0-9]{2}(?:[A-Za-z0-9]{2}|[A-Za-z0-9]=|==)"
)
_KEY_DIGITS = r"[0-9]{1,18}"


def encode_cursor(key: int) -> str:
    """Return the cursor for the page that starts after ``key``."""
    return base64.b64encode(b"%d" % key).decode("ascii")


def decode_cursor(cursor: str) -> int:
    """Decode a cursor to its key. Raises ``ValueError`` if the cursor is invalid."""
    digits = (
        base64.b64decode(cursor).decode("latin-1")
        if re.fullmatch(_PADDED_BASE64, cursor)
        else ""
    )
    if not re.fullmatch(_KEY_DIGITS, digits):
        raise ValueError(f"not a page cursor: {cursor!r}")
    return int(digits)


def encode_cursor_expr(key: Column) -> Column:
    """Encode a key column as cursors, in the same format as :func:`encode_cursor`."""
    return F.base64(key.cast("string").cast("binary"))


def decode_cursor_expr(cursor: Column) -> Column:
    """Decode a cursor column to keys, returning null for invalid cursors."""
    encoded = when(cursor.rlike(rf"\A{_PADDED_BASE64}\z"), cursor)
    digits = decode(unbase64(encoded), "ISO-8859-1")
    return when(digits.rlike(rf"\A{_KEY_DIGITS}\z"), digits).cast("bigint")
