"""Encode accidents as arrays of categorical ``name=value`` features for the models in this package."""

from __future__ import annotations

from collections.abc import Iterable

# SQL expressions for features that do not map directly to a silver column.
_DERIVED_FEATURES = {"periodo": "try_cast(substr(horario, 1, 2) AS int) div 3 * 3"}


def build_features_sql(names: Iterable[str]) -> str:
    """Build the SQL expression for an accident's feature array. Null is treated as its own category."""
    feature_exprs = (
        f"concat_ws('=', '{name}', string({_DERIVED_FEATURES.get(name, name)}))"
        for name in names
    )
    return f"array({', '.join(feature_exprs)})"
