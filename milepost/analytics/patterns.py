"""Frequent itemset mining over the causes, types and conditions of fatal accidents."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    shiftleft,
    shiftright,
    sort_array,
)

from milepost.analytics.totals import total_and_fatal_accident_aggs
from milepost.operators.shaping import sum_columns
from milepost.schema import UNKNOWN
from milepost.sources.scratch import materialize_with_totals

PATTERN_COLUMNS = (
    "causa_acidente",
    "tipo_acidente",
    "fase_dia",
    "condicao_metereologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
)
MIN_SUPPORT_PERCENT = 2
MIN_FATAL_ACCIDENTS = 3

# A row has one value per column, so at most 100 / MIN_SUPPORT_PERCENT of a column's values are frequent.
_BITS_PER_COLUMN = (100 // MIN_SUPPORT_PERCENT).bit_length()
_COLUMN_MASKS = [
    (2**_BITS_PER_COLUMN - 1) << (_BITS_PER_COLUMN * index)
    for index in range(len(PATTERN_COLUMNS))
]
_SUBSET_MASKS = [
    sum(masks)
    for masks in product(*((0, mask) for mask in _COLUMN_MASKS))
    if any(masks)
]


def mine_frequent_fatal_patterns(silver: DataFrame) -> DataFrame:
    """Return every ``column=value`` itemset that meets the minimum support among fatal accidents, with its lift.

    Silver is scanned once and aggregated per distinct combination. The few frequent values are dictionary-encoded
    and bit-packed, so each combination is a single integer and its subsets are extracted with bitmasks.
    """
    combinations, totals = materialize_with_totals(
        silver.groupBy(*PATTERN_COLUMNS).agg(*total_and_fatal_accident_aggs()),
        accidents=expr("coalesce(sum(accidents), 0)"),
        fatal=expr("coalesce(sum(fatal_accidents), 0)"),
    )
    min_support_count = max(
        -(-totals["fatal"] * MIN_SUPPORT_PERCENT // 100), MIN_FATAL_ACCIDENTS
    )
    is_frequent = f"fatal_accidents >= {min_support_count}"
    frequent_values = _collect_frequent_values(combinations, is_frequent)

    packed_code, items = lit(0), []
    for index, column in enumerate(PATTERN_COLUMNS):
        column_values = lit(frequent_values.get(column, [])).cast("array<string>")
        shift = _BITS_PER_COLUMN * index
        packed_code += shiftleft(
            coalesce(array_position(column_values, col(column)), lit(0)), shift
        )
        value_code = shiftright(
            col("subset").bitwiseAND(_COLUMN_MASKS[index]), shift
        ).cast("int")
        items.append(concat(lit(f"{column}="), get(column_values, value_code - 1)))
    presence_mask_sql = " + ".join(
        f"IF(code & {mask}L = 0, 0L, {mask}L)" for mask in _COLUMN_MASKS
    )

    return (
        combinations.groupBy(packed_code.alias("code"))
        .agg(*sum_columns("fatal_accidents", "accidents"))
        .selectExpr("*", f"{presence_mask_sql} AS present")
        .selectExpr(
            "*",
            f"explode(array({', '.join(f'{mask}L' for mask in _SUBSET_MASKS)})) AS mask",
        )
        .filter("present & mask = mask")
        .groupBy(expr("code & mask AS subset"))
        .agg(*sum_columns("fatal_accidents", "accidents"))
        .filter(is_frequent)
        .select(
            sort_array(array_compact(array(*items))).alias("pattern"),
            "fatal_accidents",
            "accidents",
            expr(
                f"try_divide(fatal_accidents / accidents * {totals['accidents']}, {totals['fatal']}) AS lift"
            ),
        )
    )


def _collect_frequent_values(
    combinations: DataFrame, is_frequent: str
) -> dict[str, list[str]]:
    frequent_items = (
        combinations.filter("fatal_accidents > 0")
        .unpivot("fatal_accidents", list(PATTERN_COLUMNS), "column", "value")
        .filter(col("value") != UNKNOWN)
        .groupBy("column", "value")
        .agg(*sum_columns("fatal_accidents"))
        .filter(is_frequent)
    )
    values_by_column: dict[str, list[str]] = {}
    for item in sorted(frequent_items.collect()):
        values_by_column.setdefault(item.column, []).append(item.value)
    return values_by_column
