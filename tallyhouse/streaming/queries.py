"""Streaming queries that process all available data in a raw table and return the stored result.

Rerunning a query with the same ``target`` processes only the files added since the last run. If
no target is given, a scratch directory is used.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import YEAR
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.streaming import feeds, monitoring, reports


def stream_clean_national(
    spark: SparkSession, data_dir: str, target: str | None = None, year: int = YEAR
) -> DataFrame:
    """Incrementally clean the national feed, keeping the first valid line per country and date."""
    store = TableStore(spark, target or create_scratch_folder(spark))
    lines = stream_table(spark, data_dir, "national_feed")
    feeds.stream_clean_national_lines(lines, store, year).awaitTermination()
    return store.read(feeds.FIRST_LINES)


def stream_municipal_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean and append each municipal sheet as it arrives, and return a summary per file."""
    store = TableStore(spark, target or create_scratch_folder(spark))
    files = stream_table(spark, data_dir, "municipal_files")
    feeds.append_municipal_sheets(files, store).awaitTermination()
    return feeds.summarize_sheet_ingestion(store)


def stream_checked_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load or quarantine each report exactly once, and count the outcomes per arrival date."""
    store = TableStore(spark, target or create_scratch_folder(spark))
    records = read_table(spark, data_dir, "municipality_records")
    reports.validate_and_load_reports(
        _stream_death_reports(spark, data_dir), records, store
    ).awaitTermination()
    return reports.summarize_load_outcomes(store)


def stream_regional_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update daily death totals for the capital and interior as reports and revisions arrive."""
    store = TableStore(spark, target or create_scratch_folder(spark))
    records = read_table(spark, data_dir, "municipality_records")
    reports.maintain_regional_totals(
        _stream_death_reports(spark, data_dir), records, store
    ).awaitTermination()
    return store.read(reports.REGIONAL_TOTALS)


def stream_arrival_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track report volume, invalid reports and arrival delays over sliding 24-hour windows."""
    store = TableStore(spark, target or create_scratch_folder(spark))
    monitoring.monitor_arrivals(
        _stream_death_reports(spark, data_dir), store
    ).awaitTermination()
    return store.read(monitoring.ARRIVAL_WINDOWS)


def stream_reporting_spells(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize reports by municipality to show which ones stopped reporting and when."""
    store = TableStore(spark, target or create_scratch_folder(spark))
    monitoring.track_reporting_sessions(
        _stream_death_reports(spark, data_dir), store
    ).awaitTermination()
    return store.read(monitoring.REPORTING_SESSIONS)


def _stream_death_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "death_reports")
