"""Tests for stored tables: atomic transactions, order-independent merges, backfills and exports."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.plans.deliveries import merging
from tallyhouse.plans.deliveries import queries_sql as deliveries_sql
from tallyhouse.plans.deliveries.audit import quarantine_unreadable
from tallyhouse.plans.municipal.publishing import MUNICIPAL_DEATHS, backfill
from tallyhouse.plans.national.cleaning import clean_national_all
from tallyhouse.plans.national.publishing import NATIONAL_CSV, export_series
from tallyhouse.plans.national.quality import find_rejected_lines
from tallyhouse.plans.register.queries_sql import UPSERT_MUNICIPALITIES
from tallyhouse.plans.register.records import CURRENT_MUNICIPALITIES, upsert_records
from tallyhouse.plans.reports.counts import DEATH_COUNTS, upsert_reports
from tallyhouse.plans.reports.queries_sql import UPSERT_DEATH_COUNTS
from tallyhouse.scratch import interim_tables, create_scratch_folder, stage
from tallyhouse.sinks.merge import get_stored_tables
from tallyhouse.sinks.store import TableStore, Table
from tallyhouse.sources.deliveries import parse_csv_texts
from tallyhouse.sources.feeds import MUNICIPAL, NATIONAL
from tallyhouse.sources.tables import SCHEMAS, read_table
from tests.helpers import assert_matches_sql, make_df, get_formatted_plan, rows_of

NUMBERS = Table("numbers", {"id": "int"})
OTHERS = Table("others", {"id": "int"})


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def odd_table(spark, odd_dir):
    return lambda name: read_table(spark, str(odd_dir), name)


def make_out_of_order_batches(df):
    """Split rows into three batches by hash, ignoring arrival time, then repeat the first batch."""
    bucket = F.pmod(F.hash(df.columns[0]), 3)
    return [df.filter(bucket == n) for n in (2, 0, 1, 2)]


def test_transaction_changes_become_visible_atomically_on_commit(spark, store):
    with store.transaction():
        store.append(NUMBERS, spark.range(2))
        store.append(OTHERS, spark.range(1))
        assert TableStore(spark, store.root).read(NUMBERS).isEmpty()
    reader = TableStore(spark, store.root)
    assert (reader.read(NUMBERS).count(), reader.read(OTHERS).count()) == (2, 1)
    assert reader.read(NUMBERS).dtypes == [("id", "int")]


def test_failed_transaction_rolls_back(spark, store):
    with store.transaction():
        store.replace(NUMBERS, spark.range(2))
    with pytest.raises(PySparkException, match="made-up"), store.transaction():
        store.notes["progress"] = 1
        store.replace(NUMBERS, spark.range(5))
        store.replace(
            OTHERS, spark.range(1).select(F.raise_error("made-up").alias("id"))
        )
    for reader in (store, TableStore(spark, store.root)):
        assert (rows_of(reader.read(NUMBERS)), reader.notes) == ([(0,), (1,)], {})


def test_write_outside_transaction_raises(spark, store):
    with pytest.raises(RuntimeError, match="outside a transaction"):
        store.append(NUMBERS, spark.range(1))


def test_table_can_be_compacted_in_place(spark, store):
    with store.transaction():
        store.append(NUMBERS, spark.range(1))
        store.append(NUMBERS, spark.range(1, 2))
        store.replace(NUMBERS, store.read(NUMBERS))
    assert (len(store.paths(NUMBERS)), rows_of(store.read(NUMBERS))) == (
        1,
        [(0,), (1,)],
    )


def test_commit_from_stale_snapshot_fails(spark, store):
    stale_store = TableStore(spark, store.root)
    with store.transaction():
        store.replace(NUMBERS, spark.range(2))
    with pytest.raises(FileExistsError), stale_store.transaction():
        stale_store.replace(NUMBERS, spark.range(5))
    assert TableStore(spark, store.root).read(NUMBERS).count() == 2


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first.startswith(f"file:{checkpoint_dir}/")
    assert first != second


def test_interim_tables_are_deleted_on_exit_and_result_is_retained(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with interim_tables(spark):
        with interim_tables(spark):
            interim_df = stage(spark.range(3))
            inner_df = stage(interim_df, is_result=True)
        assert not exists_on_disk(interim_df)
        result_df = stage(inner_df, is_result=True)
    assert (
        not exists_on_disk(inner_df)
        and exists_on_disk(result_df)
        and result_df.count() == 3
    )


def test_upsert_reports_handles_out_of_order_and_replayed_batches(
    odd_table, odd_dir, store
):
    for batch_df in make_out_of_order_batches(odd_table("death_reports")):
        upsert_reports(batch_df, store)
    assert_matches_sql(
        store.read(DEATH_COUNTS).drop("received_at"), UPSERT_DEATH_COUNTS, odd_dir
    )


def test_upsert_writes_deltas_without_rewriting_base_data(spark, store):
    def make_reports(codes: range, version: int):
        received_at = datetime(2021, 3, 1)
        day = date(2021, 2, 14)
        rows = [(version, received_at, code, day, version) for code in codes]
        return make_df(spark, SCHEMAS["death_reports"], rows)

    upsert_reports(make_reports(range(50_000), 0), store)
    (base_path,) = store.paths(DEATH_COUNTS)
    for version in range(1, 11):
        upsert_reports(make_reports(range(1), version), store)
        first_path, *deltas = store.paths(DEATH_COUNTS)
        assert (
            first_path == base_path
            and spark.read.parquet(*deltas).count() == len(deltas) < 8
        )
    paths_on_disk = set(map(str, Path(store.root).glob("death_counts/*/month=*")))
    assert set(store.superseded_paths()) == paths_on_disk - set(
        store.paths(DEATH_COUNTS)
    )

    reader = TableStore(spark, store.root)
    counts_df = reader.read(get_stored_tables(reader)[DEATH_COUNTS.name])
    assert rows_of(counts_df.groupBy("muertes").count()) == [(0, 49_999), (10, 1)]


def test_predicate_pushdown_skips_already_merged_files(
    odd_table, store, as_on_a_cluster
):
    files_df = odd_table("national_files")
    (max_file_id,) = files_df.agg(F.max("file_id")).first()
    merging.merge_national(files_df.filter(F.col("file_id") < max_file_id), store)
    unmerged_df = merging.find_unmerged_files(files_df, NATIONAL, store)
    assert rows_of(unmerged_df, "file_id") == [(max_file_id,)]
    (csv_text_scan,) = re.findall(
        r"PushedFilters: .*\nReadSchema: .*csv_text", get_formatted_plan(unmerged_df)
    )
    assert f"GreaterThanOrEqual(file_id,{max_file_id})" in csv_text_scan


def test_upsert_records_handles_out_of_order_and_replayed_batches(
    odd_table, odd_dir, store
):
    for batch_df in make_out_of_order_batches(odd_table("municipality_records")):
        upsert_records(batch_df, store)
    stored_df = store.read(CURRENT_MUNICIPALITIES).drop("received_at")
    assert_matches_sql(stored_df, UPSERT_MUNICIPALITIES, odd_dir)


def test_merge_national_handles_out_of_order_and_replayed_batches(
    odd_table, odd_dir, store
):
    for batch_df in make_out_of_order_batches(odd_table("national_files")):
        paths_before = store.paths(merging.NATIONAL_COUNTS)
        merging.merge_national(batch_df, store)
    assert (
        store.paths(merging.NATIONAL_COUNTS) == paths_before
    ), "the last run has no new file"
    stored_df = store.read(merging.NATIONAL_COUNTS).drop("fetched_at")
    assert_matches_sql(stored_df, deliveries_sql.MERGE_NATIONAL_FILES, odd_dir)


def test_summary_retains_municipal_counts_received_before_national_data(
    odd_table, odd_dir, store
):
    national_df, (batch_1, batch_2, batch_3, _) = (
        odd_table("national_files"),
        make_out_of_order_batches(odd_table("municipal_files")),
    )
    for inputs in [
        (national_df.limit(0), batch_1),
        (national_df, batch_2),
        (national_df, batch_3),
    ]:
        merging.update_summary(*inputs, store)
    stored_df = store.read(merging.DAILY_SUMMARY)
    casts = ", ".join(
        f"{name}::DECIMAL(38, 0) AS {name}" for name in stored_df.columns[-2:]
    )
    expected_sql = (
        f"SELECT * REPLACE ({casts}) FROM ({deliveries_sql.UPDATE_DAILY_SUMMARY})"
    )
    assert_matches_sql(stored_df, expected_sql, odd_dir)
    with pytest.raises(ValueError, match="holds the summary of"):
        merging.update_summary(national_df, batch_1, store, year=2022)


def test_backfill_with_empty_input_clears_only_target_year(odd_table, store):
    feed_df = odd_table("municipal_feed")
    backfill(feed_df, store)
    other_year_paths = store.paths(MUNICIPAL_DEATHS, [2020, 2022])
    assert store.partitions(MUNICIPAL_DEATHS) == {2020, 2021, 2022}
    backfill(feed_df.limit(0), store, 2021)
    assert store.paths(MUNICIPAL_DEATHS) == other_year_paths


def test_export_is_globally_sorted_and_overwrites_previous_output(
    spark, given_dir, tmp_path, as_on_a_cluster
):
    series_df = clean_national_all(read_table(spark, str(given_dir), "national_feed"))
    export_series(series_df, str(tmp_path))
    series_2022_df = series_df.filter(F.year("date_reported") == 2022)
    export_dir = Path(export_series(series_2022_df, str(tmp_path)))

    assert export_dir == tmp_path / "national_csv"
    assert [path.name for path in tmp_path.rglob("report_year=*")] == [
        "report_year=2022"
    ]
    lines_per_file = [
        path.read_text().splitlines() for path in sorted(tmp_path.rglob("*.csv"))
    ]
    assert len(lines_per_file) > 1
    assert all(
        lines[0].startswith("country_code,date_reported,") for lines in lines_per_file
    )
    sort_keys = [line.split(",")[:2] for lines in lines_per_file for line in lines[1:]]
    assert sort_keys == sorted(sort_keys)
    assert (
        len(sort_keys)
        == series_2022_df.count()
        == NATIONAL_CSV.read(spark, str(tmp_path)).count()
    )


def test_valid_and_rejected_lines_reconcile_with_input(spark, data_dir):
    feed_df = read_table(spark, str(data_dir), "national_feed")
    rejected_df = find_rejected_lines(feed_df)
    assert rejected_df.select(*feed_df.columns).exceptAll(feed_df).isEmpty()
    assert rejected_df.count() + clean_national_all(feed_df).count() == feed_df.count()


def test_unreadable_files_and_lines_are_quarantined_with_source_metadata(
    odd_table, odd_dir, store
):
    quarantined = quarantine_unreadable(
        store, parse_csv_texts(odd_table("municipal_files"), MUNICIPAL)
    )
    files_sql = deliveries_sql.files_with_status(MUNICIPAL)
    lines_sql = deliveries_sql.data_lines(MUNICIPAL)
    assert_matches_sql(
        quarantined["refused_municipal_files"].select("file_id", "csv_text", "status"),
        f"SELECT file_id, csv_text, status FROM ({files_sql}) WHERE status <> 'ok'",
        odd_dir,
    )
    assert_matches_sql(
        quarantined["malformed_municipal_lines"],
        f"SELECT fetched_at, file_id, line_no, line FROM ({lines_sql}) WHERE malformed",
        odd_dir,
    )
