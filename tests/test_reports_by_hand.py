"""Test reports against hand-computed rows: ties, year boundaries, gaps and division by zero.

All test data is synthetic.
"""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse import catalog
from tallyhouse.plans.national import replay
from tallyhouse.plans.national.publishing import NATIONAL_SERIES
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources.tables import SCHEMAS
from tests.helpers import make_arrow_table, rows_of
from tests.sample_feeds import build_sheet_schema

DEC_31, JAN_1, JAN_2, JAN_4 = date(2020, 12, 31), *(
    date(2021, 1, day) for day in (1, 2, 4)
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables) -> list[tuple]:
        for table_name, table in tables.items():
            pq.write_table(table, tmp_path / f"{table_name}.parquet")
        return rows_of(catalog.queries()[name](spark, str(tmp_path)))

    return run_query


def feed(*records: tuple):
    """Build a one-country feed from (date, new cases, total cases, new deaths, total deaths)."""
    rows = [
        (n, day, "GT", "", "", *map(str, counts))
        for n, (day, *counts) in enumerate(records)
    ]
    return make_arrow_table(SCHEMAS["national_feed"], rows)


def sheet(date_cols: list[str], *lines: str):
    return make_arrow_table(
        build_sheet_schema(*date_cols),
        [(n, *x.split(",")) for n, x in enumerate(lines, 1)],
    )


def make_reports_table(*rows: tuple):
    return make_arrow_table(
        SCHEMAS["death_reports"], [(n, *row) for n, row in enumerate(rows)]
    )


def test_trends_skip_missing_days_and_span_year_boundary(run):
    national_feed = feed(
        ("12/31/2020", 0, 0, 0, 0),
        ("1/1/2021", 6, 10, 3, 1),
        ("1/7/2021", 12, 20, 1, 5),
        ("1/8/2021", 3, 40, 0, 5),
    )
    assert run("national_trends", national_feed=national_feed) == [
        ("GT", DEC_31, 1, 0, 0, None, None),
        ("GT", JAN_1, 2, 3, 1.5, None, 0.1),
        ("GT", date(2021, 1, 7), 2, 9, 2, None, 0.25),
        ("GT", date(2021, 1, 8), 2, 7.5, 0.5, 2.5, 0.125),
    ]


def test_peak_week_uses_year_of_week_start_and_breaks_ties_by_earliest(run):
    national_feed = feed(
        ("12/31/2020", 1, 0, 0, 0),
        ("1/3/2021", 2, 0, 4, 0),
        ("1/10/2021", 5, 0, 0, 0),
        ("1/11/2021", 5, 0, 0, 0),
    )
    assert run("national_peaks", national_feed=national_feed) == [
        ("GT", 2020, "cases", date(2020, 12, 28), 3, 3),
        ("GT", 2020, "deaths", date(2020, 12, 28), 4, 4),
        ("GT", 2021, "cases", JAN_4, 5, 10),
        ("GT", 2021, "deaths", JAN_4, 0, 0),
    ]


def test_lag_correlation_uses_calendar_days_and_requires_three_pairs_with_variance(run):
    counts = {1: (1, 9), 2: (2, 6), 3: (3, 4), 4: (3, 2), 6: (3, 2), 7: (3, 2)}
    national_feed = feed(
        *((f"1/{n}/2021", cases, 0, deaths, 0) for n, (cases, deaths) in counts.items())
    )
    lags = [row[2:] for row in run("case_death_lag", national_feed=national_feed)]
    assert [pair_count for pair_count, _ in lags] == [6, 4, 3, 3, 2, 2, 1] + [0] * 22
    # At lag 1, deaths = 8 - 2 * cases. At lag 3, deaths are always 2 (zero variance).
    assert [lags[1][1], lags[3][1], lags[4][1]] == [pytest.approx(-1), None, None]


def test_cumulative_totals_may_jump_across_gaps_but_not_decrease(run):
    national_feed = feed(
        ("12/31/2020", 9, 10, 9, 5),
        ("1/1/2021", 3, 12, 1, 6),
        ("1/4/2021", 1, 90, 0, 4),
    )
    assert run("cumulative_breaks", national_feed=national_feed) == [
        ("GT", JAN_1, "cases", DEC_31, 2, 3, "mismatch"),
        ("GT", JAN_4, "deaths", JAN_1, -2, 0, "decrease"),
    ]


def test_rollup_counts_population_once_per_reporting_municipality(run):
    date_cols = ["d_1_1_2021", "d_1_2_2021", "d_2_1_2021"]
    municipal_feed = sheet(date_cols, "Uno,1,A,1,1000,1,2,", "Dos,2,B,2,0,4,,1")
    actual = run("deaths_rollup", municipal_feed=municipal_feed)
    assert actual[:3] == [
        ("country", -1, -1, "2021", 8, 2, 1000, 800),
        ("country", -1, -1, "2021-01", 7, 2, 1000, 700),
        ("country", -1, -1, "2021-02", 1, 1, 0, None),
    ]
    assert ("municipality", 1, 1, "2021", 3, 1, 1000, 300) in actual and len(
        actual
    ) == 13


def test_as_of_snapshots_cut_off_at_midnight_and_allow_downward_revisions(run):
    before_midnight = datetime(2021, 1, 31, 23, 59)
    midnight = datetime(2021, 2, 1)
    reports = make_reports_table(
        (before_midnight, 1, JAN_1, 9),
        (before_midnight, 1, JAN_1, 7),
        (midnight, 1, JAN_1, 2),
    )
    actual = run("deaths_as_known", death_reports=reports)
    assert actual[:2] == [
        (date(2021, 2, 1), JAN_1, 1, 7),
        (date(2021, 3, 1), JAN_1, 1, 2),
    ]
    assert len(actual) == 15


def test_spike_must_exceed_trailing_four_week_baseline(run):
    counts = {
        DEC_31: 35,
        date(2021, 1, 28): 5,
        date(2021, 1, 29): 5,
        date(2021, 6, 1): 4,
    }
    reports = make_reports_table(
        *((datetime(2022, 1, 1), 1, *count) for count in counts.items())
    )
    assert run("death_spike_alerts", death_reports=reports) == [
        (1, DEC_31, 35, 0),
        (1, date(2021, 1, 29), 5, 5),
    ]


def test_dimension_conflicts_ignore_case_and_flag_those_hidden_by_cleaning(run):
    lines = [
        "Uno,1,A,1,9,0",
        "UNO,1,a,1,9,0",
        "Uno,1,A,1,8,0",
        "Una,1,B,2,9,0",
        "Dos,2,B,2,9,0",
    ]
    assert run("dimension_conflicts", municipal_feed=sheet(["d_1_1_2021"], *lines)) == [
        ("departamento", 1, 2, True, False, False, 1, 4, True),
        ("municipio", 1, 2, False, False, True, 1, 3, False),
        ("municipio", 2, 2, False, True, False, 4, 5, True),
    ]


def test_daily_summary_avoids_int64_overflow_and_keeps_only_national_dates(run):
    large_count = 10**18 - 1
    lines = (f"Uno,1,A,{n},9,{large_count},{large_count}" for n in range(11))
    municipal_feed = sheet(["d_1_1_2021", "d_1_4_2021"], *lines)
    national_feed = feed(("1/1/2021", 1, 2, 3, 4), ("1/2/2021", 5, 6, 7, 8))
    assert run(
        "daily_summary", national_feed=national_feed, municipal_feed=municipal_feed
    ) == [
        (JAN_1, 1, 2, 3, 4, 11 * large_count, None),
        (JAN_2, 5, 6, 7, 8, None, None),
    ]


def test_rejected_municipalities_and_facts_are_traced_to_misspelled_department(run):
    municipal_feed = sheet(
        ["d_1_1_2021", "d_1_2_2021"], "Uno,1,A,1,9,1,2", "Una,1,B,2,9,3,x"
    )
    national_feed = feed(("1/1/2021", 1, 1, 1, 1))
    assert run(
        "trace_load_losses", national_feed=national_feed, municipal_feed=municipal_feed
    ) == [
        ("departamento", 2, 1, None, "repeated_key", 1, 3, 2, 2, 3, 0),
        ("general_data_by_fecha", 1, None, JAN_1, "null_value", None, 1, 0, 0, 0, 1),
    ]


def test_replay_inserts_only_new_dates_and_is_idempotent(spark, tmp_path):
    raw_dates = ["1/1/2021", "2021-01-01", "1/2/21", "1/2/21", "2021-01-02", "2021-1-4"]
    national_feed = feed(
        *((day, n, n, n, "x" if n == 2 else n) for n, day in enumerate(raw_dates))
    )
    store = TableStore(spark, str(tmp_path))
    replay.store_with_quarantine(spark.createDataFrame(national_feed), store)
    for _ in range(2):
        replay.replay_bad_dates(store, ["yyyy-MM-dd", "M/d/yy"])
        series = rows_of(store.read(NATIONAL_SERIES), "date_reported", "new_cases")
        assert series == [(JAN_1, 0), (JAN_2, 3)]
        assert rows_of(
            store.read(replay.REJECTED_LINES), "line_no", "date_reported", "reason"
        ) == [
            (1, "2021-01-01", "repeated_date"),
            (2, "1/2/21", "bad_count"),
            (4, "2021-01-02", "repeated_date"),
            (5, "2021-1-4", "bad_date"),
        ]
