"""An incrementally maintained aggregate over a source table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from milepost.operators.joins import anti_join
from milepost.schema import TableSpec
from milepost.sources.tables import TableSource, Warehouse
from milepost.streaming.readers import receipts_table_spec, unseen_rows
from milepost.streaming.runner import Subscription


class LiveTable:
    """An incremental aggregate of a ``source`` table, with one row per ``key``.

    ``contributions`` maps source rows to the key and ``measures`` columns. Each measure has a data
    type and an aggregate function, such as ``sum``, that can also merge partial aggregates. Each batch
    appends one row per affected key, and these are merged on read. The cost of an upsert therefore
    depends only on its batch, and no separate state store is needed. :meth:`compact` persists the merged rows.

    Set ``redelivered`` if source rows can arrive more than once: their ids are then tracked for
    deduplication. ``shown`` lists the SQL expressions selected on read.
    """

    def __init__(
        self,
        name: str,
        source: TableSpec,
        contributions: Callable[[DataFrame], DataFrame],
        key: Mapping[str, str],
        measures: Mapping[str, tuple[str, str]],
        redelivered: bool = False,
        shown: Sequence[str] = ("*",),
    ) -> None:
        columns = {
            **key,
            **{measure: data_type for measure, (_, data_type) in measures.items()},
        }
        self.spec = TableSpec(
            "live",
            name,
            columns,
            {"origin": "string", "batch_id": "bigint"},
            rising=("batch_id",),
        )
        self.source = source
        self._contributions = contributions
        self._key = list(key)
        self._redelivered = redelivered
        self._shown = shown
        self._merges = [
            f"{agg_func}({measure}) AS {measure}"
            for measure, (agg_func, _) in measures.items()
        ]

    def follow(self, warehouse: Warehouse, tables: TableSource | None = None) -> None:
        """Process pending source rows from ``tables``, which defaults to the warehouse.

        If a repair has modified the source, its aggregates are rebuilt from scratch.
        """
        subscription = Subscription(warehouse, self.spec.name, self.source, tables)
        origin = subscription.origin
        if subscription.starts_anew:
            for spec in filter(
                warehouse.exists,
                (self.spec, receipts_table_spec(self.spec.name, self.source)),
            ):
                warehouse.replace(
                    spec,
                    warehouse.read(spec, lineage=True).filter(col("origin") != origin),
                )

        def upsert(batch: DataFrame, batch_id: int) -> None:
            # Skip keys already written with this batch id, so a replay after a restart is idempotent.
            written = warehouse.read_between(
                self.spec, "batch_id", batch_id, batch_id
            ).filter(col("origin") == origin)
            dedup_context = unseen_rows(
                warehouse, self.spec.name, self.source, batch, origin
            )
            with dedup_context if self._redelivered else nullcontext(batch) as df:
                changes = anti_join(
                    self._merged(self._contributions(df)), written, self._key
                )
                warehouse.append(
                    self.spec,
                    changes.withColumns(
                        {"origin": lit(origin), "batch_id": lit(batch_id)}
                    ),
                )

        subscription.catch_up(upsert)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current aggregate for each key."""
        return self._merged(warehouse.read(self.spec)).selectExpr(*self._shown)

    def compact(self, warehouse: Warehouse) -> None:
        """Write the merged rows as a new table version to keep reads cheap."""
        by_origin = warehouse.read(self.spec, lineage=True).groupBy(
            *self._key, "origin"
        )
        warehouse.replace(
            self.spec,
            by_origin.agg(*map(expr, [*self._merges, "max(batch_id) AS batch_id"])),
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._key).agg(*map(expr, self._merges))
