"""The accident list: a denormalized view of the star schema, with one row per fact that has a date and location."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from milepost.operators.joins import lookup_join
from milepost.plans.star import with_attributes
from milepost.schema import (
    DIM_CAUSE,
    DIM_DATE,
    DIM_LOCATION,
    DIM_TYPE,
    FACTS,
    LOCATION_KEY,
    TableSpec,
    accident_fields,
)
from milepost.sources.tables import TableSource

ACCIDENT_LIST = TableSpec(
    "exports",
    "accident_list",
    {
        "sk_acidente": "bigint",
        "data_completa": "date",
        "ano": "int",
        **accident_fields(*LOCATION_KEY, "causa_acidente", "tipo_acidente"),
        "classificacao": "string",
        **accident_fields("mortos", "feridos_graves", "feridos_leves", "veiculos"),
    },
)


def get_listed_facts(
    star: TableSource,
    facts: DataFrame | None = None,
    uf: str | None = None,
    location_keys: Collection[int] | None = None,
) -> DataFrame:
    """Inner join facts to the location and date dimensions, optionally filtering by state (``uf``).

    If the facts reference only a few locations, pass them as ``location_keys`` to read just those dimension rows.
    """
    facts = star.read(FACTS) if facts is None else facts
    locations = star.read(DIM_LOCATION).select(DIM_LOCATION.key, *LOCATION_KEY)
    if uf is not None:
        locations = locations.filter(col("uf") == uf)
    if location_keys is not None:
        key_literals = ", ".join(f"{key}L" for key in location_keys)
        locations = locations.filter(
            f"{DIM_LOCATION.key} IN ({key_literals or 'NULL'})"
        )
    row_bound = None if location_keys is None else len(location_keys)
    joined_df = lookup_join(
        facts,
        locations,
        [DIM_LOCATION.key],
        spread=FACTS.key,
        how="inner",
        row_bound=row_bound,
    )
    return with_attributes(joined_df, star, DIM_DATE, "data_completa", "ano")


def enrich_listed_facts(listed_facts: DataFrame, star: TableSource) -> DataFrame:
    """Add cause and type attributes (null if unmatched) and select the 14 accident list columns."""
    enriched_df = with_attributes(
        listed_facts, star, DIM_CAUSE, "causa_acidente", how="left"
    )
    enriched_df = with_attributes(
        enriched_df, star, DIM_TYPE, "tipo_acidente", "classificacao", how="left"
    )
    return enriched_df.select(*ACCIDENT_LIST.columns)


def build_accident_list(star: TableSource) -> DataFrame:
    """Return the full accident list, in no particular order."""
    return enrich_listed_facts(get_listed_facts(star), star)
