"""Load stage: populate the star schema from silver.

Dimensions are written before the facts that reference them, and each write appends only missing rows.
An interrupted load can therefore be completed by rerunning it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from milepost.concurrency import run_concurrently
from milepost.monitoring.ledger import LOAD, Run, recorded_stage
from milepost.operators.joins import anti_join_if_nonempty
from milepost.operators.ordering import NumberedRows, number_rows
from milepost.plans.aggregates import update_aggregates
from milepost.plans.dimensions import DIMENSIONS, LOCATION, with_natural_keys
from milepost.schema import FACTS, MEASURES, SILVER
from milepost.sources.scratch import materialize, materialize_with_totals, scratch_scope
from milepost.sources.tables import ACCIDENT_YEAR, Warehouse

# Low-cardinality dimensions, whose size does not scale with the number of accidents.
_SMALL_DIMENSIONS = tuple(
    dimension for dimension in DIMENSIONS if dimension is not LOCATION
)


def load_star(
    warehouse: Warehouse,
    silver: DataFrame | None = None,
    batch_rows: int = 0,
    run: Run | None = None,
) -> int:
    """Load ``silver`` (default: the warehouse's table), update the aggregates and return the new fact count.

    Empty input leaves the tables unchanged. ``batch_rows`` writes facts in batches of that size so that
    a long load keeps its progress if interrupted; 0 means a single write.
    """
    if batch_rows < 0:
        raise ValueError(f"batch_rows must not be negative, got {batch_rows}")
    silver = warehouse.read(SILVER) if silver is None else silver
    with recorded_stage(warehouse, LOAD, run) as report:
        loaded_count = load_rows(warehouse, silver, batch_rows)
        if loaded_count is not None:
            update_aggregates(warehouse)
        report.rows(loaded_count or 0)
    return loaded_count or 0


def load_rows(
    warehouse: Warehouse, silver: DataFrame, batch_rows: int = 0
) -> int | None:
    """Insert missing dimension members and append a fact for each silver row not yet loaded.

    Returns the number of new facts, or None if silver is empty. Silver is scanned three times,
    each time for different columns.
    """
    id_range = extend_dimensions(warehouse, silver)
    if id_range is None:
        return None
    # Facts are stored in id order, so the range filter lets incremental loads skip older files.
    loaded_ids = warehouse.read_between(FACTS, "source_id", *id_range).selectExpr(
        "source_id AS id"
    )
    first_key = warehouse.highest_key(FACTS) + 1
    with scratch_scope(warehouse.spark):
        facts, fact_count = build_facts(
            warehouse, anti_join_if_nonempty(silver, loaded_ids, ["id"]), first_key
        )
        batch_size = batch_rows or max(fact_count, 1)
        for start_key in range(first_key, first_key + fact_count, batch_size):
            warehouse.append(
                FACTS,
                facts.filter(
                    col(FACTS.key).between(start_key, start_key + batch_size - 1)
                ),
            )
    return fact_count


def extend_dimensions(
    warehouse: Warehouse, silver: DataFrame
) -> tuple[int, int] | None:
    """Insert missing members into all five dimensions. Return silver's id range, or None if it is empty.

    New surrogate keys also exceed all foreign keys in the fact table. Otherwise an orphaned fact
    could silently join to an unrelated new member.
    """
    accidents = with_natural_keys(silver)
    max_referenced_keys = warehouse.highest(FACTS)
    natural_keys = [dimension.natural_key for dimension in _SMALL_DIMENSIONS]
    members = accidents.groupingSets(
        natural_keys, *(column for key in natural_keys for column in key)
    )
    with scratch_scope(warehouse.spark):
        members, id_range = materialize_with_totals(
            members.agg(F.min("id").alias("low"), F.max("id").alias("high")),
            low=F.min("low"),
            high=F.max("high"),
        )
        if id_range["low"] is None:
            return None
        sources = {**dict.fromkeys(_SMALL_DIMENSIONS, members), LOCATION: accidents}
        run_concurrently(
            warehouse.spark,
            [
                partial(
                    dim.extend, warehouse, df, above=max_referenced_keys.get(dim.key, 0)
                )
                for dim, df in sources.items()
            ],
        )
    return id_range["low"], id_range["high"]


def build_facts(
    warehouse: Warehouse, silver: DataFrame, first_key: int
) -> NumberedRows:
    """Build one fact per silver row with a date and a state, assigning consecutive keys in id order."""
    accidents = with_natural_keys(silver).filter(
        "data_completa IS NOT NULL AND uf IS NOT NULL"
    )
    for dimension in _SMALL_DIMENSIONS:
        accidents = dimension.resolve(warehouse, accidents)
    foreign_keys = [dim.key for dim in _SMALL_DIMENSIONS]
    year_expr = f"year(data_completa) AS {ACCIDENT_YEAR}"
    projected_df = accidents.selectExpr(
        "id", *foreign_keys, *LOCATION.natural_key, *MEASURES, "horario", year_expr
    )
    # Location skew detection and the sort's range partitioning both sample, so materialize to avoid rescanning silver.
    facts = LOCATION.resolve(warehouse, materialize(projected_df)).drop(
        *LOCATION.natural_key
    )
    return number_rows(
        facts.withColumnRenamed("id", "source_id"), ["source_id"], FACTS.key, first_key
    )
