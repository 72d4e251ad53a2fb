"""Warehouse load tests on the sample feeds: results, restarts, appends and database writes."""

import sqlite3
from contextlib import closing
from dataclasses import replace
from datetime import date, datetime
from itertools import islice
from pathlib import Path

import pytest

from tallyhouse.operators.batches import assign_batches
from tallyhouse.plans.warehouse.corrections import apply_corrections
from tallyhouse.plans.warehouse.load import Load, load_warehouse, start_from_feeds
from tallyhouse.plans.warehouse.star import offers_from_feeds
from tallyhouse.plans.warehouse.tables import (
    DEATHS,
    DEPARTMENTS,
    SUMMARY,
    TABLES,
    Warehouse,
)
from tallyhouse.session import session_settings
from tallyhouse.settings import LoadSettings
from tallyhouse.sinks.transactions import LEDGER_DDL, insert_batches, sqlite_database
from tallyhouse.sources.csv_files import scan_csv
from tallyhouse.sources.feeds import NATIONAL
from tallyhouse.sources.tables import SCHEMAS
from tests.helpers import make_df, rows_of
from tests.sample_feeds import (
    DEATH_ROWS,
    MUNICIPAL_CSV,
    NATIONAL_CSV,
    TABLE_ROWS,
    build_sheet_schema,
)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    feed_dir = tmp_path_factory.mktemp("feeds")
    (feed_dir / "national.csv").write_text("ï»¿" + NATIONAL_CSV, encoding="utf-8")
    (feed_dir / "municipal.csv").write_text(MUNICIPAL_CSV, encoding="utf-8")
    national_df = scan_csv(spark, str(feed_dir / "national.csv")).withColumnsRenamed(
        NATIONAL.columns
    )
    return national_df, scan_csv(spark, str(feed_dir / "municipal.csv"))


@pytest.fixture
def settings(tmp_path):
    return LoadSettings(str(tmp_path), batch_size=2)


@pytest.fixture(scope="module")
def loaded(feeds, tmp_path_factory):
    return load_warehouse(
        *feeds, LoadSettings(str(tmp_path_factory.mktemp("full")), batch_size=2)
    )


def read_warehouse_rows(spark, settings):
    warehouse = Warehouse(spark, settings.target)
    return [rows_of(warehouse.read(table)) for table in TABLES]


def get_file_mtimes(root_dir):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def test_loaded_tables_match_expected_rows(loaded):
    assert [rows_of(loaded.warehouse.read(table)) for table in TABLES] == TABLE_ROWS
    assert rows_of(loaded.report())[-1] == ("total", 20, 18, 10, 1)


def test_quarantine_keeps_full_rows_with_nulls_for_missing_source_data(loaded):
    assert rows_of(loaded.rejected(SUMMARY)) == [
        (date(2021, 1, 3), 7, 137, 1, 16, None, 3, 3, 2, "null_value"),
        (date(2021, 1, 4), 0, 137, 0, 16, None, None, 4, 2, "null_value"),
    ]


def test_retry_by_row_recovers_valid_rows_idempotently(spark, feeds, settings):
    load = load_warehouse(*feeds, replace(settings, batch_size=50))
    assert rows_of(load.report())[-1] == ("total", 20, 16, 3, 1)
    for _ in range(2):
        load.retry_by_row()
        assert read_warehouse_rows(spark, settings) == TABLE_ROWS
    assert rows_of(load.rejected(SUMMARY), "row_no", "batch_id") == [(3, 1), (4, 1)]


def test_load_resumed_after_each_step_matches_uninterrupted_load(
    spark, feeds, settings
):
    settings = replace(settings, load_id="nightly", installments=3)
    start_from_feeds(*feeds, settings)
    fact_snapshots = []
    while list(islice(Load(Warehouse(spark, settings.target)).steps(), 1)):
        fact_snapshots.append(read_warehouse_rows(spark, settings)[2])
    assert fact_snapshots == [DEATH_ROWS[:count] for count in (0, 0, 4, 8, 9, 9)]
    assert read_warehouse_rows(spark, settings) == TABLE_ROWS

    mtimes_before = get_file_mtimes(settings.target)
    assert rows_of(load_warehouse(*feeds, settings).report())[-1] == (
        "total",
        20,
        18,
        10,
        1,
    )
    assert get_file_mtimes(settings.target) == mtimes_before


def test_crash_before_publish_does_not_expose_uncommitted_rows(spark, feeds, settings):
    class CrashingWarehouse(Warehouse):
        def accept(self, table, outcome):
            super().accept(table, outcome)
            if table is DEATHS:
                raise OSError("made-up failure")

    settings = replace(settings, load_id="nightly")
    start_from_feeds(*feeds, settings)
    with pytest.raises(OSError, match="made-up"):
        Load(CrashingWarehouse(spark, settings.target)).finish()
    assert read_warehouse_rows(spark, settings) == [*TABLE_ROWS[:2], [], []]
    with pytest.raises(RuntimeError, match="finish the load"):
        load_warehouse(*feeds, replace(settings, load_id="next", append=True))

    load_warehouse(*feeds, settings)
    assert read_warehouse_rows(spark, settings) == TABLE_ROWS


def test_append_continues_id_sequence_and_full_refresh_resets_it(
    spark, feeds, settings
):
    load_warehouse(*feeds, replace(settings, year=2020))
    append_load = load_warehouse(*feeds, replace(settings, append=True))
    assert read_warehouse_rows(spark, settings)[2][4:] == [
        (n + 4, *rest) for n, *rest in DEATH_ROWS
    ]
    assert set(rows_of(append_load.rejected(DEPARTMENTS), "reason")) == {
        ("repeated_key",)
    }
    load_warehouse(*feeds, settings)
    assert read_warehouse_rows(spark, settings) == TABLE_ROWS
    load_warehouse(*feeds, replace(settings, year=2030))
    assert read_warehouse_rows(spark, settings) == [[], [], [], []]


def test_readers_see_previous_snapshot_until_refresh_completes(spark, feeds, settings):
    load_warehouse(*feeds, settings)
    refresh_settings = replace(settings, year=2020, load_id="refresh")
    partial_load = start_from_feeds(*feeds, refresh_settings)
    assert list(islice(partial_load.steps(), 3))[-1] is DEATHS
    assert read_warehouse_rows(spark, settings) == TABLE_ROWS
    assert partial_load.warehouse.superseded_paths() == []
    load_warehouse(*feeds, refresh_settings)
    assert {fact[2] for fact in read_warehouse_rows(spark, settings)[2]} == {
        date(2020, 12, 31)
    }


def test_resuming_load_with_different_settings_raises(feeds, settings):
    start_from_feeds(*feeds, replace(settings, load_id="nightly"))
    with pytest.raises(ValueError, match="year 2021, not 2022"):
        start_from_feeds(*feeds, replace(settings, load_id="nightly", year=2022))


@pytest.mark.parametrize(
    ("missing", "expected"),
    [("drop", [(1, 5), (2, 7)]), ("fill", [(1, 5), (0, 5), (2, 7)])],
)
def test_day_with_null_counts_is_dropped_or_filled(spark, settings, missing, expected):
    counts = {"1/1/2021": ("1", "5"), "1/2/2021": (None, None), "1/3/2021": ("2", "7")}
    national_rows = [
        (n, day, "GT", "", "", *counts[day], "0", "0") for n, day in enumerate(counts)
    ]
    municipal_rows = [
        (n, f"D{n}", str(n), "X", str(n), "9", "0", "0", "0") for n in (1, 2)
    ]
    national_df = make_df(spark, SCHEMAS["national_feed"], national_rows)
    municipal_df = make_df(spark, build_sheet_schema(*counts), municipal_rows)
    warehouse = load_warehouse(
        national_df, municipal_df, replace(settings, missing=missing)
    ).warehouse
    assert [row[2:4] for row in rows_of(warehouse.read(SUMMARY))] == expected


def test_corrections_preserve_ids_and_are_idempotent(spark, feeds, settings):
    warehouse = load_warehouse(*feeds, settings).warehouse
    counts = [
        (101, 1, 8),
        (101, 1, 5),
        (108, 1, 0),
        (108, 2, 3),
        (999, 1, 1),
        (710, 1, -1),
    ]
    reports_df = make_df(
        spark,
        SCHEMAS["death_reports"],
        [
            (n, datetime(2021, 2, 1), code, date(2021, 1, day), deaths)
            for n, (code, day, deaths) in enumerate(counts)
        ],
    )
    expected = [
        (1, 101, date(2021, 1, 1), 5),
        *DEATH_ROWS[1:],
        (10, 108, date(2021, 1, 2), 3),
    ]
    for expected_changes in ([(1, "updated"), (10, "inserted")], []):
        assert rows_of(apply_corrections(warehouse, reports_df)) == expected_changes
        assert read_warehouse_rows(spark, settings)[2] == expected


@pytest.mark.parametrize(("per_commit", "commits"), [(1, 4), (3, 2), (100, 1)])
def test_batches_in_same_commit_are_rejected_independently(
    spark, tmp_path, per_commit, commits
):
    def get_commit_count() -> int:
        # The file change counter in the SQLite header counts commits that modified the file.
        return int.from_bytes(db_path.read_bytes()[24:28])

    db_path = tmp_path / "live.db"
    database = replace(
        sqlite_database(str(db_path)), batches_per_commit=per_commit, max_connections=1
    )
    database.execute(LEDGER_DDL, "CREATE TABLE numbers (n BIGINT NOT NULL, name TEXT)")
    df = spark.range(1, 3001).selectExpr(
        "id row_no", "nullif(id, 1190) n", "string(id) name"
    )
    commits_before = get_commit_count()
    for _ in range(2):
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "250"}
        ):
            log_df = insert_batches(
                assign_batches(df, 600), database, "numbers", ["n", "name"], "a"
            )
        assert rows_of(log_df, "batch_id", "n_rows", "inserted") == [
            (n, 600, n != 2) for n in range(1, 6)
        ]
    assert get_commit_count() - commits_before == commits
    with closing(sqlite3.connect(db_path)) as connection:
        actual = connection.execute("SELECT * FROM numbers").fetchall()
    assert actual == [(n, str(n)) for n in range(1, 3001) if not 600 < n <= 1200]
