"""The five dimensions of the star schema. They are append-only: existing rows are never updated."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from milepost import schema
from milepost.functions.calendar import calendar_attributes
from milepost.operators.joins import anti_join, lookup_join
from milepost.operators.ordering import number_rows
from milepost.operators.shaping import first_per_key
from milepost.sources.scratch import scratch_scope
from milepost.sources.tables import TableSource, Warehouse

# Placeholders for a missing cause or type. These are never inserted as dimension members.
MISSING_VALUE_MARKERS = ("", "nan")


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension's members are derived from accidents.

    The first ``natural_key`` column must be non-null. With ``nulls_match``, the others may be null
    and are compared with null-safe equality. ``first_seen`` columns come from the member's accident
    with the lowest id, and ``derived`` columns are computed from the first key column.
    """

    table: schema.TableSpec
    natural_key: tuple[str, ...]
    nulls_match: bool = False
    first_seen: tuple[str, ...] = ()
    derived: Callable[[Column], dict[str, Column]] | None = None

    @property
    def key(self) -> str:
        return self.table.key

    def members(self, accidents: DataFrame) -> DataFrame:
        """Return the distinct members referenced by accidents prepared with :func:`with_natural_keys`."""
        required_column = col(self.natural_key[0])
        valid_df = accidents.filter(required_column.isNotNull())
        if self.first_seen:
            members_df = first_per_key(
                valid_df, self.natural_key, "id", self.first_seen
            )
        else:
            members_df = valid_df.select(*self.natural_key).distinct()
        return (
            members_df.withColumns(self.derived(required_column))
            if self.derived
            else members_df
        )

    def extend(self, warehouse: Warehouse, accidents: DataFrame, above: int = 0) -> int:
        """Insert missing members and return the number inserted.

        New surrogate keys are consecutive in natural-key order and exceed both the existing keys and ``above``.
        """
        missing_df = anti_join(
            self.members(accidents),
            warehouse.read(self.table),
            self.natural_key,
            self.nulls_match,
        )
        first_key = max(warehouse.highest_key(self.table), above) + 1
        with scratch_scope(warehouse.spark):
            keyed_df, row_count = number_rows(
                missing_df, self.natural_key, self.key, first_key
            )
            return warehouse.append(self.table, keyed_df) if row_count else 0

    def resolve(self, tables: TableSource, accidents: DataFrame) -> DataFrame:
        """Add this dimension's surrogate key to each accident, using the lowest key for duplicate members."""
        lookup_df = (
            tables.read(self.table)
            .groupBy(*self.natural_key)
            .agg(F.min(self.key).alias(self.key))
        )
        return lookup_join(
            accidents,
            lookup_df,
            self.natural_key,
            spread="id",
            nulls_match=self.nulls_match,
        )


DATE = Dimension(schema.DIM_DATE, ("data_completa",), derived=calendar_attributes)
LOCATION = Dimension(
    schema.DIM_LOCATION,
    schema.LOCATION_KEY,
    nulls_match=True,
    first_seen=schema.LOCATION_ATTRIBUTES,
)
CAUSE = Dimension(schema.DIM_CAUSE, ("causa_acidente",))
TYPE = Dimension(schema.DIM_TYPE, ("tipo_acidente",))
CONDITION = Dimension(schema.DIM_CONDITION, schema.CONDITIONS)

# Location is last because only its lookup needs a shuffle, and by then keys have replaced the other strings.
DIMENSIONS = (DATE, CAUSE, TYPE, CONDITION, LOCATION)


def with_natural_keys(silver: DataFrame) -> DataFrame:
    """Rename and normalize silver columns to match the dimensions' natural keys."""
    normalized_columns = {
        column: when(~col(column).isin(*MISSING_VALUE_MARKERS), col(column))
        for column in (*CAUSE.natural_key, *TYPE.natural_key)
    }
    return (
        silver.withColumnRenamed("data_inversa", "data_completa")
        .withColumns(normalized_columns)
        .fillna(schema.UNKNOWN, list(schema.CONDITIONS))
    )
