"""Generate small raw tables with many edge cases. All names, counts and malformed text are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.sources.feeds import LABEL_COLUMNS, NATIONAL
from tallyhouse.sources.tables import SCHEMAS
from tests.helpers import make_arrow_table

EDGE_CASE_NUMBERS = [
    *[None, "", " ", "  ", "n/a", "NA", "Na", "NULL", "x", "1e3", "٣", "2,0", '"'],
    *[
        "007",
        "-0",
        "-1",
        "+3",
        " 4",
        "5 ",
        "1.0",
        " +2.00 ",
        "1.",
        ".0",
        "1.5",
        "\t6",
        "7\n",
    ],
    *["2147483647", "2147483648", "0" * 17 + "9", "0" * 18 + "9", "9" * 15, "9" * 19],
]
EDGE_CASE_DATES = [
    *[
        None,
        "",
        "NA",
        "2021-01-05",
        "1/5/21",
        " 1/5/2021",
        "1/5/2021\n",
        "001/5/2021",
        "0/5/2021",
    ],
    *[
        "2/29/2021",
        "2/29/2020",
        "13/1/2021",
        "12/31/1899",
        "1/1/2200",
        "01/05/2021",
        "1/5/02021",
    ],
]
EDGE_CASE_COUNTRIES = [
    None,
    "",
    "na",
    "gt",
    "GT ",
    " GT",
    'G"T',
    "G,T",
    "G\nT",
    "G\rT",
    "#G",
    "\\",
    "𝐆",
]
EDGE_CASE_NAMES = [
    *[
        None,
        "",
        " ",
        "  ",
        "NA",
        "None",
        "San-José",
        "A_1",
        "Pete\u0301n",
        "PetÃ©n",
        "x" * 51,
    ],
    *[
        "San\u00a0Juan",
        " Peña ",
        "Línea\n",
        "A\r\nB",
        "ñ" * 50,
        "ÜBER",
        "a\u2003b",
        "a\u200bb",
    ],
]
DEPARTMENTS = {1: "Capital", 2: "Petén", 7: "Sololá", 22: "Río Frío"}
SHEET_DAYS = [
    *(date(2020, 12, 29) + timedelta(n) for n in range(12) if n != 6),
    *(date(2021, month, 14) for month in (2, 3, 11)),
    *[date(2021, 12, 31), date(2022, 1, 1), date(2022, 1, 2)],
]
# Includes local times that are nonexistent or ambiguous due to DST in the test time zone.
EDGE_CASE_TIMESTAMPS = [
    datetime(2020, 12, 1),
    datetime(2021, 2, 28, 2, 30),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 3, 28, 2, 30, 0, 1),
    datetime(2021, 6, 30, 23, 59, 59, 999999),
    datetime(2021, 7, 1),
    datetime(2021, 11, 7, 1, 30),
    datetime(2022, 4, 1, 6),
]


def write_tables(output_dir: Path, seed: int = 0, empty: bool = False) -> Path:
    """Write all six raw tables as Parquet. If `empty` is set, write the schemas with no rows."""
    rng = random.Random(seed)
    day_columns = [f"d_{day.month}_{day.day}_{day.year}" for day in SHEET_DAYS]
    string_columns_ddl = ", ".join(
        f"{name} string" for name in [*LABEL_COLUMNS, *day_columns]
    )
    schemas = {**SCHEMAS, "municipal_feed": f"line_no bigint, {string_columns_ddl}"}
    tables = {
        "national_feed": [
            (3 * n - 50, *_generate_national_line(rng)) for n in range(1500)
        ],
        "municipal_feed": [
            (2 * n - 9, *_generate_sheet_line(rng, SHEET_DAYS, 600)) for n in range(900)
        ],
        "national_files": _files(rng, _generate_national_file),
        "municipal_files": _files(rng, _generate_municipal_file),
        "death_reports": _add_duplicates(
            rng, [_generate_death_report(rng, n - 20) for n in range(2500)]
        ),
        "municipality_records": _add_duplicates(
            rng, [_generate_municipality_record(rng, n - 20) for n in range(300)]
        ),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = make_arrow_table(schemas[name], [] if empty else rows)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def _maybe_inject_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _format_feed_date(day: date) -> str:
    return f"{day.month}/{day.day}/{day.year}"


def _generate_national_line(rng: random.Random) -> list:
    if rng.random() < 0.01:
        return [rng.choice([None, "", "NA"]) for _ in NATIONAL.columns]
    day = rng.choice(
        [rng.choice(SHEET_DAYS), date(2021, 8, 20) + timedelta(rng.randrange(70))]
    )
    return [
        _maybe_inject_edge_case(rng, _format_feed_date(day), EDGE_CASE_DATES, 0.08),
        _maybe_inject_edge_case(
            rng, rng.choice(["GT", "GT", "NA", "KX-1", "Ｇ"]), EDGE_CASE_COUNTRIES, 0.15
        ),
        rng.choice(["Land", 'Land, "the"', None]),
        _maybe_inject_edge_case(
            rng, "WEST", ["EAST", "UNKNOWN", "ALL", "NA", None, "WEST "], 0.4
        ),
        *(
            _maybe_inject_edge_case(rng, str(rng.randrange(4)), EDGE_CASE_NUMBERS, 0.07)
            for _ in range(4)
        ),
    ]


def _generate_sheet_line(
    rng: random.Random, days: list, num_municipalities: int
) -> list:
    code = rng.randrange(num_municipalities)
    department = _maybe_inject_edge_case(
        rng, list(DEPARTMENTS)[code % 4], list(DEPARTMENTS), 0.01
    )
    name = DEPARTMENTS[department]
    return [
        _maybe_inject_edge_case(
            rng, name, [name.upper(), name.lower(), None, "S.N."], 0.1
        ),
        _maybe_inject_edge_case(
            rng, str(department), [f"0{department}", "0", "23", "1.0", None, "2"], 0.08
        ),
        _maybe_inject_edge_case(rng, f"Villa {code}", EDGE_CASE_NAMES, 0.02),
        _maybe_inject_edge_case(rng, str(code), [f"0{code}", *EDGE_CASE_NUMBERS], 0.02),
        _maybe_inject_edge_case(rng, str(code % 7 * 100), EDGE_CASE_NUMBERS, 0.02),
        *(
            _maybe_inject_edge_case(
                rng, str(rng.randrange(3)), EDGE_CASE_NUMBERS, 1 if code < 3 else 0.1
            )
            for _ in days
        ),
    ]


def _generate_national_file(rng: random.Random) -> list[list]:
    extra_columns = rng.choice([[], ["Note"]])
    lines = [
        _generate_national_line(rng) + extra_columns for _ in range(rng.randrange(25))
    ]
    return [[*NATIONAL.columns, *extra_columns], *lines]


def _generate_municipal_file(rng: random.Random) -> list[list]:
    day_headers = [
        _format_feed_date(day) for day in rng.sample(SHEET_DAYS, rng.randrange(8))
    ]
    day_headers += _maybe_inject_edge_case(
        rng, [], [["total"], ["2/30/2021"], ["1/5/2021", "01/05/2021"], [""]], 0.15
    )
    return [
        [*LABEL_COLUMNS, *day_headers],
        *(_generate_sheet_line(rng, day_headers, 25) for _ in range(rng.randrange(15))),
    ]


def _files(rng: random.Random, generate_lines) -> list[tuple]:
    texts = [_render_csv(rng, generate_lines(rng)) for _ in range(70)]
    texts += [
        None,
        "",
        "",
        "\n",
        "\ufeff",
        "<html>gone</html>",
        *rng.choices(texts[:3], k=6),
    ]
    return [
        (n - 5, "feed.csv", rng.choice(EDGE_CASE_TIMESTAMPS), text)
        for n, text in enumerate(texts)
    ]


def _render_csv(rng: random.Random, lines: list[list]) -> str:
    column_order = rng.sample(range(len(lines[0])), len(lines[0]))
    column_order = _maybe_inject_edge_case(
        rng, column_order, [column_order[1:], column_order + column_order[:1]], 0.1
    )
    quote_probability = rng.choice([0, 0, 0.3, 1])
    line_ending = rng.choice(["\n", "\r\n"])

    def format_field(value: str | None) -> str:
        text = (value or "").replace("\n", "")
        quoted = '"' + text.replace('"', '""') + '"'
        return (
            quoted
            if rng.random() < quote_probability or '"' in text or "," in text
            else text
        )

    header, *body = (
        ",".join(format_field(line[index]) for index in column_order) for line in lines
    )
    for n, line in enumerate(body):
        malformed_lines = [
            "",
            " ",
            line + ",",
            line.rpartition(",")[0],
            '"' + line,
            line + '"',
            f'""{line}',
        ]
        body[n] = _maybe_inject_edge_case(
            rng, line, [*malformed_lines, line + "\r", header], 0.15
        )
    bom = _maybe_inject_edge_case(
        rng, "", ["\ufeff", "\ufeff", "ï»¿", "ï»¿", "\ufeffï»¿", "\ufeff\ufeff"], 0.3
    )
    return (
        bom
        + line_ending.join([header, *body])
        + rng.choice(["", line_ending, line_ending, "\r"])
    )


def _generate_timestamp(rng: random.Random, base_date: date) -> datetime:
    timestamp = datetime.combine(base_date, datetime.min.time()) + timedelta(
        hours=rng.randrange(-30, 400)
    )
    return _maybe_inject_edge_case(
        rng, timestamp, [*EDGE_CASE_TIMESTAMPS, datetime(1969, 12, 31, 23)], 0.25
    )


def _generate_municipality_code(rng: random.Random) -> int | None:
    code = rng.choice([1, rng.randrange(90), rng.randrange(90)])
    return _maybe_inject_edge_case(
        rng, code, [None, -5, -(2**31) - 1, 2**31, 2**62], 0.06
    )


def _generate_death_report(rng: random.Random, report_id: int) -> tuple:
    day = rng.choice(
        [rng.choice(SHEET_DAYS), date(2021, 5, 20) + timedelta(rng.randrange(45))]
    )
    deaths = _maybe_inject_edge_case(
        rng, rng.randrange(9), [None, -1, 2**31 - 1, 2**31, -(2**40)], 0.05
    )
    return (
        report_id,
        _generate_timestamp(rng, day),
        _generate_municipality_code(rng),
        _maybe_inject_edge_case(rng, day, [None], 0.03),
        deaths,
    )


def _generate_municipality_record(rng: random.Random, record_id: int) -> tuple:
    name = "".join(rng.choices("aÁnÑ e", k=rng.randrange(1, 6)))
    return (
        record_id,
        _generate_timestamp(rng, rng.choice(SHEET_DAYS)),
        _generate_municipality_code(rng),
        _maybe_inject_edge_case(rng, name, EDGE_CASE_NAMES, 0.12),
        _maybe_inject_edge_case(rng, rng.choice([1, 2, 22]), [None, 0, 23], 0.06),
        _maybe_inject_edge_case(rng, 1000, [None, 0, -1, 7, 2**31 - 1, 2**31], 0.2),
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
