"""Tests that streaming results are independent of arrival order, failures and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.folders import Folder
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import monitoring, queries, queries_sql
from tests.helpers import assert_matches_sql

STREAMED_TABLES = {
    "stream_clean_national": "national_feed",
    "stream_municipal_files": "municipal_files",
    "stream_checked_load": "death_reports",
    "stream_regional_totals": "death_reports",
    "stream_arrival_windows": "death_reports",
    "stream_reporting_spells": "death_reports",
}


def write_files_incrementally(source_dir, data_dir, table_name, num_files):
    """Split a table into several Parquet files, yielding after each one is written."""
    register_file = "municipality_records.parquet"
    pq.write_table(pq.read_table(source_dir / register_file), data_dir / register_file)
    table = pq.read_table(source_dir / f"{table_name}.parquet")
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir()
    for i, row_indices in enumerate(
        np.array_split(np.arange(table.num_rows), num_files)
    ):
        pq.write_table(table.take(row_indices), table_dir / f"{i}.parquet")
        yield


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    original_create_text = Folder.create_text

    def run_stream():
        return getattr(queries, name)(
            spark, str(tmp_path), target=str(tmp_path / "target")
        )

    def run_with_failure(after_commit: bool):
        def inject_failure(*args):
            if after_commit:
                original_create_text(*args)
            raise OSError("made-up failure")

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create_text", inject_failure)
            with pytest.raises(StreamingQueryException, match="made-up"):
                run_stream()

    file_writer = write_files_incrementally(odd_dir, tmp_path, STREAMED_TABLES[name], 3)
    next(file_writer)
    run_with_failure(after_commit=True)
    next(file_writer)
    run_with_failure(after_commit=False)
    next(file_writer)
    run_stream()
    assert_matches_sql(run_stream(), getattr(queries_sql, name.upper()), odd_dir)


def test_running_stream_does_not_rewrite_old_closed_sessions(
    spark, given_dir, tmp_path
):
    reports = pq.read_table(given_dir / "death_reports.parquet").sort_by("received_at")
    table_dir = tmp_path / "death_reports.parquet"
    store = TableStore(spark, str(tmp_path / "target"))
    table_dir.mkdir()
    stream_df = stream_table(spark, str(tmp_path), "death_reports")
    query = monitoring.track_reporting_sessions(
        stream_df, store, interval="100 milliseconds"
    )
    try:
        old_session_paths = []
        for i, batch in enumerate([reports[:-1000], reports[-1000:]]):
            pq.write_table(batch, table_dir / "_draft")
            (table_dir / "_draft").rename(table_dir / f"{i}.parquet")
            query.processAllAvailable()
            old_session_paths.append(
                store.paths(monitoring.REPORTING_SESSIONS, [202101])
            )
    finally:
        query.stop()
    assert old_session_paths[0] == old_session_paths[1] != []
    stored_df = store.read(monitoring.REPORTING_SESSIONS)
    assert_matches_sql(stored_df, queries_sql.STREAM_REPORTING_SPELLS, given_dir)
