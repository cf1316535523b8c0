"""A small synthetic export covering the edge cases that the table schemas allow.

Its files and messages are deliberately malformed. Values are sampled from short lists, so ties, duplicates
and boundary values are common. The data is also skewed: a third of the accidents share one location and date.
"""

from __future__ import annotations

import base64
import json
import random
from datetime import date, timedelta
from decimal import Decimal

from milepost import schema
from tests import rows

DAYS = [
    date(year, month, day)
    for year in range(2019, 2024)
    for month, day in ((1, 1), (2, 28), (3, 1), (12, 31))
]
COORDINATES = [
    ("-23.5", "-46.6"),
    ("0", "0"),
    ("89.999", "10"),
    ("10", "179.999"),
    ("10", "-179.999"),
    ("95", "10"),
]
SILVER_VALUES = {
    "data_inversa": DAYS,
    "horario": [
        "00:00:00",
        "00:05:00",
        "00:10:00",
        "00:55:00",
        "01:00:00",
        "23:55:00",
        "24:00:00",
        "7:05:00",
        "",
        None,
    ],
    "uf": ["SP", "SP", "MG", "sp", "S", "", None],
    "br": ["101", "101", "101.0", None],
    "km": [
        "-10.001",
        "-0.5",
        "0",
        "1",
        "1.999",
        "2",
        "3.001",
        "5",
        "9.999",
        "10",
        "25.5",
        "700",
        None,
    ],
    "municipio": ["SÃO A", "SAO A", " são  a", "VILA B", "", None],
    "causa_acidente": [
        "Sono",
        "sono",
        "Óleo",
        "O\N{COMBINING ACUTE ACCENT}leo",
        "nan",
        "",
        "Ignorado",
        "d'água",
        None,
    ],
    "tipo_acidente": ["Batida", "Batida", "Queda", "nan", None],
    "fase_dia": ["Dia", "Noite", "Ignorado", None],
    "condicao_metereologica": ["Chuva", "Sol", "Neve", "Ignorado", None],
    "tipo_pista": ["Dupla", None],
    "tracado_via": [
        "Reta",
        "Curva;Reta",
        "Curva; Curva ;;Ignorado",
        "Ponte\t",
        ";",
        None,
    ],
    "mortos": [0, 0, 0, 1, 3, -1],
    "feridos_graves": [0, 0, 1, -2],
    "pessoas": [0, 1, 2**31 - 1],
    "ilesos": [0, 1, 2**31 - 1],
    "regional": ["R1", "Ignorado", None],
    "delegacia": ["D1", "D2", None],
    "uop": ["P1", "P2", None],
}
RAW_VALUES = {
    "id": ["7", "7.0", "8", " 8", "9", "nan", None],
    "data_inversa": [
        "2021-03-01",
        "2022-12-31",
        " 1/3/2021\xa0",
        "31/12/2021",
        "2021-02-30",
        "2021-3-1",
        "",
        None,
    ],
    "horario": ["7:5:3", "23:59:59", "24:00:00", "10:30", "\t01:02:03", None],
    "uf": ["SP", " sp ", "Minas", "r j", "nan", "  ", None],
    "br": ["101", "101", "101.0", "101.50", "1e2", "200000257.0", "None", "NA", None],
    "km": [
        "1,5",
        "2.0005",
        "-0,0005",
        "1e1",
        "1.234,5",
        "99999999",
        ".5",
        "1d",
        "NaN",
        None,
    ],
    "municipio": [
        "SÃO A",
        'diz "oi"; tchau',
        "a\\b",
        '{"x": 1.50}',
        "NONE",
        "nan",
        None,
    ],
    "causa_acidente": ["Sono", "Óleo ", "", None],
    "mortos": ["0", "1", "2.7", "-2.7", "1e2", "1,5", "+3", "2147483648", "x", None],
    "latitude": ["-23,5505", "12345,0", "0", None],
}
BAD_BODIES = [
    None,
    "",
    " ",
    "timeout",
    '[{"uf": "SP"',
    "[] []",
    "[],[]",
    '{"uf": "SP"}',
    "[1]",
    "[{}, null]",
    "null",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    silver = [_generate_accident(rng, key) for key in range(3, 1200, 3)]
    return {
        "acidentes": silver
        + [{**row, "id": row["id"] + 1} for row in rng.sample(silver, 30)],
        **_generate_star_schema(rng, silver),
        "csv_lines": _generate_csv_lines(rng),
        "acidentes_raw": _generate_bronze(rng),
        "queue_messages": _generate_queue(rng),
        "run_ledger": _generate_ledger(rng),
        "api_requests": _generate_requests(rng),
    }


def _sample_values(rng: random.Random, choices: dict[str, list]) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _generate_accident(rng: random.Random, key: int) -> dict:
    values = _sample_values(rng, SILVER_VALUES)
    for name, centre in zip(("latitude", "longitude"), rng.choice(COORDINATES)):
        offset = Decimal(rng.choice([0, rng.randint(-900_000, 900_000)])).scaleb(-8)
        values[name] = Decimal(centre) + offset if rng.random() < 0.9 else None
    if rng.random() < 1 / 3:
        values.update(
            uf="SP", br="101", km="2", municipio="SÃO A", data_inversa=date(2021, 3, 1)
        )
    return rows.make_accident(
        key,
        **values,
        processed_at=rows.NOON + timedelta(hours=rng.randrange(-9000, 9000, 11)),
    )


def _generate_star_schema(
    rng: random.Random, silver: list[dict]
) -> dict[str, list[dict]]:
    """Generate dimensions with duplicate natural keys, and facts with some orphan keys just above the maximum."""
    locations = [row for row in silver[:60] if row["uf"] is not None]
    foreign_keys = {
        "sk_tempo": [*range(1, 17), None],
        "sk_localizacao": [*range(1, len(locations) + 3), None],
        "sk_causa": [1, 2, 3, 4, 5, None],
        "sk_tipo": [1, 2, 3, 4, None],
        "sk_condicao": [1, 2, 3, 4, None],
    }
    facts = []
    for key in range(-4, 1400, 2):
        source = rng.choice(silver[:250])
        copied = {
            name: source[name]
            for name in (*schema.MEASURES, "horario")
            if rng.random() < 0.95
        }
        source_id = rng.choice([source["id"]] * 8 + [source["id"] + 1, None])
        facts.append(
            rows.make_fact(
                key, **_sample_values(rng, foreign_keys), **copied, source_id=source_id
            )
        )
    causes = [("Sono", None), ("Sono", None), ("nan", "Outros"), ("Óleo", "Via")]
    return {
        "fato_acidente": facts,
        "dim_tempo": [
            rows.make_calendar_day(key, day)
            for key, day in enumerate([*DAYS[:13], DAYS[10]], start=1)
        ],
        "dim_localizacao": [
            {**row, "sk_localizacao": key} for key, row in enumerate(locations, start=1)
        ],
        "dim_causa": [
            dict(zip(schema.DIM_CAUSE.columns, (key, *cause)))
            for key, cause in enumerate(causes, start=1)
        ],
        "dim_tipo_acidente": [
            {"sk_tipo": key, "tipo_acidente": text}
            for key, text in enumerate(["Batida", "Batida", ""], start=1)
        ],
        "dim_condicao": [
            {**rows.CONDITIONS, "sk_condicao": key, "fase_dia": day_phase}
            for key, day_phase in enumerate(["Dia", "Dia", "Ignorado"], start=1)
        ],
    }


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def format_field(text: str | None) -> str:
        should_quote = text is not None and (
            '"' in text or ";" in text or rng.random() < 0.2
        )
        return '"' + text.replace('"', '""') + '"' if should_quote else text or ""

    def make_lines(header: list[str]) -> list[str | None]:
        lines = [None, "", ";".join(map(format_field, header))]
        for _ in range(70):
            values = _sample_values(rng, RAW_VALUES)
            fields = [
                format_field(values.get(name.strip().lower().replace(" ", "_")))
                for name in header
            ]
            lines.append(
                ";".join(
                    rng.choice([fields] * 8 + [fields[:2], [*fields, ""], [], [" "]])
                )
            )
        return [*lines, lines[2], lines[-1]]

    names = list(RAW_VALUES)
    files = {
        "acidentes_2021.csv": make_lines(names),
        "lote 1/acidentes_2021.csv": make_lines(
            [f" {name.title().replace('_', ' ')} " for name in reversed(names)]
        ),
        "../_lote[2]:ã%41/acidentes_2022.csv": make_lines(
            [*names, "uf", "UF", "", "_source_year"]
        ),
        "lote 1/acidentes_2020.csv": make_lines(names),
        "lote 1/acidentes_2023.csv": [None],
        "lote 3/acidentes_2023.csv": ["id;uf"],
        "lote 4/acidentes_2023.csv": ["", ""],
        "velhos_acidentes_2021.csv": make_lines(names[:3]),
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    archived = [
        {
            "line_id": 2 * index,
            "source_file": name,
            "line": None if line is None else line.encode("latin-1"),
        }
        for index, (name, line) in enumerate(lines)
    ]
    return rng.sample(archived, len(archived))


def _generate_json_record(rng: random.Random) -> str:
    def serialize(text: str | None) -> str:
        is_number = text in (
            "7",
            "7.0",
            "8",
            "101",
            "101.0",
            "101.50",
            "1e2",
            "200000257.0",
            "2.0005",
            "-2.7",
            "1",
        )
        return (
            text
            if is_number and rng.random() < 0.7
            else json.dumps(text, ensure_ascii=rng.random() < 0.5)
        )

    fields = [
        field
        for field in _sample_values(rng, RAW_VALUES).items()
        if rng.random() < 0.95
    ]
    fields += rng.choice(
        [[], [], [("UF", "MG")], [("mortos", "1")], [("_nota", "x"), ("a,uf", "y")]]
    )
    format_name = rng.choice(
        [str, str.upper, lambda name: f" {name.replace('a_i', 'a i')}\xa0"]
    )
    return (
        "{"
        + ", ".join(
            f'"{format_name(name)}": {serialize(text)}' for name, text in fields
        )
        + "}"
    )


def _generate_bronze(rng: random.Random) -> list[dict]:
    texts = [_generate_json_record(rng) for _ in range(300)] + [
        "{}",
        "[]",
        "",
        "7",
        '{"data_inversa": "2021-03-01"} x',
    ]
    return [
        rows.make_bronze_row(5 * key, text, rng.choice(["a.csv", "A.csv", None]))
        for key, text in enumerate(texts)
    ]


def _generate_queue(rng: random.Random) -> list[dict]:
    valid = [
        "["
        + ", ".join(_generate_json_record(rng) for _ in range(rng.randrange(12)))
        + "] "
        for _ in range(40)
    ]
    bodies = rng.sample(valid + BAD_BODIES, len(valid + BAD_BODIES))
    messages = [
        {
            **rows.make_message(3 * key, body),
            "published_at": rows.NOON + timedelta(minutes=rng.randrange(999)),
        }
        for key, body in enumerate(bodies)
    ]
    return messages + rng.choices(messages, k=15)


def _generate_ledger(rng: random.Random) -> list[dict]:
    choices = {
        "run_id": [1] * 10 + list(range(2, 22)),
        "stage": ["ingestion", "transform", "load", "quality", "Load"],
        "attempt": [1, 1, 1, 2, 3, 4],
        "source_year": ["2021", "2022", None],
        "row_count": [0, 10, 2**40, None],
        "error_type": ["ValueError", "", None, None, None],
        "duration_s": [
            -1.0,
            1.0,
            5.5,
            600.0,
            601.0,
            float("nan"),
            float("inf"),
            None,
            None,
        ],
        "finished_at": [rows.NOON + timedelta(minutes=30 * step) for step in range(30)],
    }
    entries = [{**_sample_values(rng, choices), "entry_id": key} for key in range(200)]
    never_succeeded = {
        **entries[0],
        "entry_id": 200,
        "stage": "export",
        "error_type": "OSError",
        "duration_s": 1.0,
    }
    return [*entries, *rng.choices(entries, k=30), never_succeeded]


def _generate_requests(rng: random.Random) -> list[dict]:
    keys = [
        b"0",
        b"2",
        b"3",
        b"007",
        b"1390",
        b"9" * 18,
        b"9" * 19,
        b"-4",
        b"abc",
        b"\xff",
        b"5\n",
    ]
    choices = {
        "endpoint": ["/acidentes", "/acidentes_offset", "/health"],
        "page_limit": [None, 1, 2, 50, 500, 0, 501],
        "page_cursor": [
            None,
            "",
            "!!",
            "NTA",
            *(base64.urlsafe_b64encode(key).decode() for key in keys),
        ],
        "page_offset": [None, 0, 1, 100, 540, 2**63 - 1, -1],
        "uf": [None, None, "sp", "MG", "XX", "S ", "S", ""],
    }
    return [
        {**_sample_values(rng, choices), "request_id": key, "requested_at": rows.NOON}
        for key in range(400)
    ]
