"""Back up the silver rows written by each consumer run, and restore silver from those backups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.monitoring.ledger import Run
from milepost.operators.duplicates import deduplicate_deliveries
from milepost.operators.joins import anti_join_if_nonempty
from milepost.schema import SILVER, WITHDRAWN_RECORDS
from milepost.sources.filesystem import FileSystem, escape_glob
from milepost.sources.scratch import scratch_scope
from milepost.sources.tables import Warehouse


def backup_folder(warehouse: Warehouse, run: Run | None = None) -> str:
    """Return the Parquet backup path for a run's cleaned rows, or the backup root if no run is given."""
    return f"{warehouse.root}/backups/{SILVER.name}" + (
        f"/run_id={run.run_id}" if run else ""
    )


def back_up(warehouse: Warehouse, run: Run, df: DataFrame) -> None:
    """Append stored silver rows to the run's backup, skipping rows backed up by an earlier attempt."""
    folder = backup_folder(warehouse, run)
    if FileSystem(warehouse.spark, folder).exists(folder):
        min_id, max_id = df.selectExpr("min(id)", "max(id)").first()
        backup_df = _read_backup(warehouse.spark, folder)
        df = anti_join_if_nonempty(
            df, backup_df.filter(backup_df.id.between(min_id, max_id)), ["id"]
        )
    df.select(*SILVER.types(lineage=True)).write.mode("append").parquet(folder)


def restore_silver(warehouse: Warehouse, backups: str) -> int:
    """Restore rows missing from silver with their original ids and timestamps, and return the row count.

    Rows backed up by multiple runs are deduplicated, and withdrawn rows are excluded.
    """

    def read_processed_ids(min_id: int, max_id: int) -> DataFrame:
        silver_ids, withdrawn_ids = (
            warehouse.read_between(spec, "id", min_id, max_id).select("id")
            for spec in (SILVER, WITHDRAWN_RECORDS)
        )
        return silver_ids.union(withdrawn_ids)

    if not FileSystem(warehouse.spark, backups).exists(backups):
        raise FileNotFoundError(f"there are no backups at {backups}")
    with scratch_scope(warehouse.spark):
        return warehouse.append(
            SILVER,
            deduplicate_deliveries(
                _read_backup(warehouse.spark, backups), ["id"], read_processed_ids
            ),
        )


def _read_backup(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SILVER.ddl(lineage=True)).parquet(
        escape_glob(folder), recursiveFileLookup=True
    )
