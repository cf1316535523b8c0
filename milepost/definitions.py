"""Reference implementations of the queries in DuckDB SQL.

They favour clear correctness over performance, and the tests validate the Spark jobs against them.
Each package stores its statements in ``sql/<query>.sql``. Files whose name starts with an underscore
are shared fragments, which a statement includes with ``{{_name}}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def load_sql_definitions() -> dict[str, str]:
    """Return the reference statement for every query expressible in SQL, keyed by query name."""
    return {
        name: expand_includes(sql)
        for name, sql in _read_sql_files().items()
        if not name.startswith("_")
    }


def expand_includes(statement: str) -> str:
    """Recursively replace a statement's include placeholders with the SQL they reference."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"\n{expand_includes(_read_sql_files()[match[1]])}",
        statement,
    )


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
