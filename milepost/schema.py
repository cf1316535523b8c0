"""Table definitions for the warehouse.

Column names are in Portuguese to match the source file headers; see the README for a glossary.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

COUNT_COLUMNS = (
    "pessoas",
    "mortos",
    "feridos_graves",
    "feridos_leves",
    "ilesos",
    "ignorados",
    "feridos",
    "veiculos",
)
MEASURES = (
    "pessoas",
    "mortos",
    "feridos_graves",
    "feridos_leves",
    "ilesos",
    "veiculos",
)
CONDITIONS = (
    "fase_dia",
    "condicao_metereologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    "sentido_via",
)
LOCATION_KEY = ("uf", "municipio", "br", "km")
LOCATION_ATTRIBUTES = ("regional", "delegacia", "uop", "latitude", "longitude")

# Lineage fields added to every record during ingestion.
LINEAGE_FIELDS = ("_source_year", "_source_file")

# Placeholder used in the source data for an unknown condition.
UNKNOWN = "Ignorado"

# The 29 fields of a cleaned accident record, in stored order.
ACCIDENT_FIELDS = {
    "data_inversa": "date",
    "dia_semana": "string",
    "horario": "string",
    "uf": "string",
    "br": "string",
    "km": "decimal(10,3)",
    "municipio": "string",
    "causa_acidente": "string",
    "tipo_acidente": "string",
    "classificacao_acidente": "string",
    "fase_dia": "string",
    "sentido_via": "string",
    "condicao_metereologica": "string",
    "tipo_pista": "string",
    "tracado_via": "string",
    "uso_solo": "string",
    **dict.fromkeys(COUNT_COLUMNS, "int"),
    "latitude": "decimal(12,8)",
    "longitude": "decimal(12,8)",
    "regional": "string",
    "delegacia": "string",
    "uop": "string",
}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The name and schema of a table.

    ``lineage`` columns are stored alongside the public columns so that reruns can detect rows that
    were already written. They are only exposed to readers on request. Every write records a high-water
    mark for each ``rising`` column, and ``by_year`` tables are partitioned by accident year.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    lineage: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)
    rising: tuple[str, ...] = ()
    by_year: bool = False

    @property
    def key(self) -> str:
        """The first column, which is the primary key of every table except the aggregates."""
        return next(iter(self.columns))

    def types(self, lineage: bool = False) -> dict[str, str]:
        return {**self.columns, **self.lineage} if lineage else dict(self.columns)

    def ddl(self, lineage: bool = False) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types(lineage).items()
        )


def accident_fields(*names: str) -> dict[str, str]:
    """Map the given accident field names to their data types."""
    return {name: ACCIDENT_FIELDS[name] for name in names}


# A full message is about 400 KB. Small row groups limit the size of a reader's column batches.
_MESSAGE_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "128"}

CSV_LINES = TableSpec(
    "landing",
    "csv_lines",
    {"line_id": "bigint", "source_file": "string", "line": "binary"},
)

BRONZE = TableSpec(
    "bronze",
    "acidentes_raw",
    {
        "id": "bigint",
        "raw_data": "string",
        "source_file": "string",
        "ingested_at": "timestamp",
    },
    lineage={"row_ordinal": "bigint", "edition": "int"},
    defaults={"ingested_at": "current_timestamp()"},
    rising=("id",),
)

SILVER = TableSpec(
    "silver",
    "acidentes",
    {"id": "bigint", **ACCIDENT_FIELDS, "processed_at": "timestamp"},
    lineage={"producer": "string", "message_id": "bigint", "record_no": "int"},
    defaults={"processed_at": "current_timestamp()"},
    rising=("id", "message_id"),
    by_year=True,
)

DIM_DATE = TableSpec(
    "gold",
    "dim_tempo",
    {
        "sk_tempo": "bigint",
        "data_completa": "date",
        "ano": "int",
        "trimestre": "int",
        "mes": "int",
        "nome_mes": "string",
        "semana_ano": "int",
        "dia_mes": "int",
        "dia_semana_num": "int",
        "dia_semana_nome": "string",
        "fim_de_semana": "boolean",
    },
    rising=("sk_tempo",),
)
DIM_LOCATION = TableSpec(
    "gold",
    "dim_localizacao",
    {
        "sk_localizacao": "bigint",
        **accident_fields(*LOCATION_KEY, *LOCATION_ATTRIBUTES),
    },
    rising=("sk_localizacao",),
)
DIM_CAUSE = TableSpec(
    "gold",
    "dim_causa",
    {"sk_causa": "bigint", "causa_acidente": "string", "categoria_causa": "string"},
    defaults={"categoria_causa": "NULL"},
    rising=("sk_causa",),
)
DIM_TYPE = TableSpec(
    "gold",
    "dim_tipo_acidente",
    {"sk_tipo": "bigint", "tipo_acidente": "string", "classificacao": "string"},
    defaults={"classificacao": "NULL"},
    rising=("sk_tipo",),
)
DIM_CONDITION = TableSpec(
    "gold",
    "dim_condicao",
    {"sk_condicao": "bigint", **accident_fields(*CONDITIONS)},
    rising=("sk_condicao",),
)
DIMENSION_TABLES = (DIM_DATE, DIM_LOCATION, DIM_CAUSE, DIM_TYPE, DIM_CONDITION)

FACTS = TableSpec(
    "gold",
    "fato_acidente",
    {
        "sk_acidente": "bigint",
        **{dimension.key: "bigint" for dimension in DIMENSION_TABLES},
        **accident_fields(*MEASURES, "horario"),
        "source_id": "bigint",
        "loaded_at": "timestamp",
    },
    defaults={**dict.fromkeys(MEASURES, "0"), "loaded_at": "current_timestamp()"},
    rising=(
        "sk_acidente",
        "source_id",
        *(dimension.key for dimension in DIMENSION_TABLES),
    ),
    by_year=True,
)
STAR_TABLES = (FACTS, *DIMENSION_TABLES)
BASE_TABLES = (BRONZE, SILVER, *STAR_TABLES)

# Watermark that tracks which facts a materialized aggregate includes.
_WATERMARK_COLUMNS = {"star_version": "string", "last_fact": "bigint"}

STATE_YEAR_SUMMARY = TableSpec(
    "gold",
    "mv_resumo_uf_ano",
    {
        "ano": "int",
        "uf": "string",
        "total_acidentes": "bigint",
        "total_mortos": "bigint",
        "total_feridos_graves": "bigint",
        "total_feridos_leves": "bigint",
        "total_veiculos": "bigint",
        "media_mortos_por_acidente": "decimal(14,4)",
    },
    lineage=_WATERMARK_COLUMNS,
)
CAUSE_YEAR_SUMMARY = TableSpec(
    "gold",
    "mv_top_causas",
    {
        "ano": "int",
        "causa_acidente": "string",
        "categoria_causa": "string",
        "total_acidentes": "bigint",
        "total_mortos": "bigint",
    },
    lineage=_WATERMARK_COLUMNS,
)
PUBLIC_TABLES = (*BASE_TABLES, STATE_YEAR_SUMMARY, CAUSE_YEAR_SUMMARY)
LAYERS = ("bronze", "silver", "gold")

QUEUE = TableSpec(
    "operations",
    "queue_messages",
    {
        "message_id": "bigint",
        "published_at": "timestamp",
        "traceparent": "string",
        "body": "string",
    },
    lineage={
        "source_file": "string",
        "batch_no": "bigint",
        "record_ids": "array<bigint>",
    },
    defaults={"published_at": "current_timestamp()", "traceparent": "NULL"},
    write_options=_MESSAGE_ROW_GROUP_OPTIONS,
)
INGESTED_FILES = TableSpec(
    "operations",
    "ingested_files",
    {
        "source_file": "string",
        "edition": "int",
        "last_ordinal": "bigint",
        "complete": "boolean",
        "stamp": "string",
        "ingested_at": "timestamp",
    },
    defaults={"ingested_at": "current_timestamp()"},
    rising=("edition",),
)
WITHDRAWN_RECORDS = TableSpec(
    "operations",
    "withdrawn_records",
    {"id": "bigint", "reason": "string", "withdrawn_at": "timestamp"},
    defaults={"withdrawn_at": "current_timestamp()"},
    rising=("id",),
)
CONSUMED_MESSAGES = TableSpec(
    "operations",
    "consumed_messages",
    {
        "message_id": "bigint",
        "producer": "string",
        "status": "string",
        "run_id": "bigint",
        "consumed_at": "timestamp",
    },
    defaults={"consumed_at": "current_timestamp()"},
    rising=("message_id",),
)
REJECTED_MESSAGES = TableSpec(
    "operations",
    "rejected_messages",
    {
        "message_id": "bigint",
        "error_type": "string",
        "deliveries": "bigint",
        "published_at": "timestamp",
        "body": "string",
    },
    write_options=_MESSAGE_ROW_GROUP_OPTIONS,
    rising=("message_id",),
)
RUN_LEDGER = TableSpec(
    "operations",
    "run_ledger",
    {
        "entry_id": "bigint",
        "run_id": "bigint",
        "stage": "string",
        "attempt": "int",
        "source_year": "string",
        "row_count": "bigint",
        "error_type": "string",
        "duration_s": "double",
        "finished_at": "timestamp",
    },
)
API_REQUESTS = TableSpec(
    "operations",
    "api_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "endpoint": "string",
        "page_limit": "int",
        "page_cursor": "string",
        "page_offset": "bigint",
        "uf": "string",
    },
)
