"""Queries over ``national_files`` and ``municipal_files``.

Queries that write use a scratch folder unless given a target. Merge queries simulate scheduled
incremental loads by running twice: first with the earlier half of the files, then with all of them.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import COUNTRY, YEAR
from tallyhouse.operators.columns import nullify_missing_tokens
from tallyhouse.plans.deliveries import audit, merging
from tallyhouse.plans.municipal.cleaning import explode_daily_cells
from tallyhouse.plans.warehouse.tables import SUMMARY
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources.deliveries import parse_csv_texts
from tallyhouse.sources.feeds import MUNICIPAL, NATIONAL, FeedSchema
from tallyhouse.sources.tables import read_table, split_by_arrival


def read_national_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national feed's parseable lines as strings, with normalized nulls and lineage."""
    return (
        parse_csv_texts(_files(spark, data_dir, NATIONAL), NATIONAL)
        .records()
        .drop("fetched_at")
    )


def read_municipal_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Unpivot municipal files with differing date columns into one long table of strings.

    In ``strict`` mode an invalid date header fails the run; otherwise only that file is rejected.
    """
    delivery = parse_csv_texts(_files(spark, data_dir, MUNICIPAL), MUNICIPAL)
    if strict:
        delivery.require_day_headers()
    records = delivery.records()
    return nullify_missing_tokens(
        explode_daily_cells(records, records.days), ["muertes"]
    ).drop("fetched_at")


def audit_feed_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate every file's header and lines, and quarantine unreadable data."""
    deliveries = [
        parse_csv_texts(_files(spark, data_dir, feed), feed)
        for feed in (NATIONAL, MUNICIPAL)
    ]
    return audit.audit_files(
        TableStore(spark, target or create_scratch_folder(spark)), *deliveries
    )


def national_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each national file's revisions to previously published values."""
    return merging.national_revisions(_files(spark, data_dir, NATIONAL))


def merge_national_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert overlapping files into the national counts table, and return it."""
    store = TableStore(spark, target or create_scratch_folder(spark))
    for files in _build_incremental_batches(spark, data_dir, NATIONAL):
        merging.merge_national(files, store)
    return store.read(merging.NATIONAL_COUNTS).drop("fetched_at")


def merge_municipal_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert overlapping files into the municipal counts table, and return it."""
    store = TableStore(spark, target or create_scratch_folder(spark))
    for files in _build_incremental_batches(spark, data_dir, MUNICIPAL):
        merging.merge_municipal(files, store)
    return store.read(merging.MUNICIPAL_COUNTS).drop("fetched_at")


def update_daily_summary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    country: str = COUNTRY,
    year: int = YEAR,
) -> DataFrame:
    """Incrementally update the daily summary table from both feeds, and return it."""
    store = TableStore(spark, target or create_scratch_folder(spark))
    feed_batches = (
        _build_incremental_batches(spark, data_dir, feed)
        for feed in (NATIONAL, MUNICIPAL)
    )
    for national_files, municipal_files in zip(*feed_batches, strict=True):
        merging.update_summary(national_files, municipal_files, store, country, year)
    summary = store.read(merging.DAILY_SUMMARY)
    return summary.withColumns(
        {name: summary[name].cast("bigint") for name in SUMMARY.sums}
    )


def _files(spark: SparkSession, data_dir: str, feed: FeedSchema) -> DataFrame:
    return read_table(spark, data_dir, f"{feed.name}_files")


def _build_incremental_batches(
    spark: SparkSession, data_dir: str, feed: FeedSchema
) -> list[DataFrame]:
    files = _files(spark, data_dir, feed)
    initial_batch, _ = split_by_arrival(files, "fetched_at")
    return [initial_batch, files]
