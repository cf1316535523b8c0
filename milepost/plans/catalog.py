"""Make the warehouse's tables reachable by name, as ``gold.fato_acidente`` and so on."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from milepost.schema import LAYERS, PUBLIC_TABLES, TableSpec
from milepost.sources.tables import Warehouse


class CatalogWarehouse(Warehouse):
    """A warehouse that registers its public tables as external tables in the session's catalog.

    ``prefix`` is prepended to the three schema names so that multiple warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"a schema prefix may only hold letters, digits and underscores: {prefix!r}"
            )
        super().__init__(spark, root)
        self.prefix = prefix

    def name_of(self, spec: TableSpec) -> str:
        return f"{self.prefix}{spec.layer}.{spec.name}"

    def create_tables(self) -> None:
        """Create the three schemas and ten tables if they do not exist. Existing rows are preserved."""
        for layer in LAYERS:
            location = _quote_sql_string(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{layer} LOCATION {location}"
            )
        for spec in PUBLIC_TABLES:
            columns_ddl = ", ".join(
                (
                    f"{name} {data_type} DEFAULT {spec.defaults[name]}"
                    if name in spec.defaults
                    else f"{name} {data_type}"
                )
                for name, data_type in spec.columns.items()
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name_of(spec)} ({columns_ddl}) "
                f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(self.create(spec))}"
            )
            if len(self.folders(spec)) > 1:
                self.compact(spec)

    def append(self, spec: TableSpec, df: DataFrame) -> int:
        rows_written = super().append(spec, df)
        self._point_at_current_version(spec)
        return rows_written

    def _make_current(
        self, spec: TableSpec, version: str, max_values: dict, metadata: dict
    ) -> None:
        super()._make_current(spec, version, max_values, metadata)
        self._point_at_current_version(spec)

    def _to_inherit(self, unchanged_partitions: list[str]) -> list[str]:
        """Inherit no partitions: a catalog table has one location, so each version must include unchanged years."""
        return []

    def _point_at_current_version(self, spec: TableSpec) -> None:
        if spec in PUBLIC_TABLES:
            self.spark.sql(
                f"ALTER TABLE {self.name_of(spec)} SET LOCATION {_quote_sql_string(self.location(spec))}"
            )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
