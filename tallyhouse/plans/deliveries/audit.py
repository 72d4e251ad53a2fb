"""Validate delivered files before loading them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.parallel import run_in_parallel
from tallyhouse.scratch import stage
from tallyhouse.sinks.store import TableStore, Table
from tallyhouse.sources.deliveries import (
    FILE_ORDER,
    LAYOUT_COLUMNS,
    STATUS_OK,
    Delivery,
    split_and_validate_lines,
)

_LINE_COUNT_COLUMNS = ("data_lines", "malformed_lines", "short_lines")


def audit_files(store: TableStore, *deliveries: Delivery) -> DataFrame:
    """Report each file's status, its line counts and the earlier file it duplicates, if any.

    Unreadable data is stored as in ``quarantine_unreadable``. Each file's text is read only once.
    """
    staged = run_in_parallel(
        store.spark, lambda delivery: stage(compute_file_stats(delivery)), deliveries
    )
    stats_by_feed = {
        delivery.feed.name: stats
        for delivery, stats in zip(deliveries, staged, strict=True)
    }
    quarantine_tables = {}
    for feed_name, stats in stats_by_feed.items():
        rejected = stats.filter(F.col("status") != STATUS_OK).drop(
            "digest", "malformed", *_LINE_COUNT_COLUMNS
        )
        malformed = stats.select(*FILE_ORDER, F.inline("malformed")).drop(
            "malformed", "short"
        )
        quarantine_tables |= _name_quarantine_tables(feed_name, rejected, malformed)
    _write_tables(store, quarantine_tables)
    reports = run_in_parallel(
        store.spark,
        lambda feed_name: _build_audit_report(feed_name, stats_by_feed[feed_name]),
        stats_by_feed,
    )
    return reduce(DataFrame.union, reports)


def compute_file_stats(delivery: Delivery) -> DataFrame:
    """Compute per-file audit statistics without a shuffle. Only rejected files keep their text."""
    is_ok = F.col("status") == STATUS_OK
    malformed = F.filter("lines", lambda line: line["malformed"])
    lines = F.when(is_ok, split_and_validate_lines(F.col("csv_text"), F.col("width")))
    stat_cols = {
        "digest": F.when(F.col("status") != "empty", F.sha2("csv_text", 256)),
        "csv_text": F.when(~is_ok, F.col("csv_text")),
        "data_lines": F.array_size("lines"),
        "malformed_lines": F.array_size(malformed),
        "short_lines": F.array_size(F.filter("lines", lambda line: line["short"])),
        "malformed": malformed,
    }
    return (
        delivery.files.withColumn("lines", lines)
        .withColumns(stat_cols)
        .drop("lines", *LAYOUT_COLUMNS)
    )


def quarantine_unreadable(
    store: TableStore, *deliveries: Delivery
) -> dict[str, DataFrame]:
    """Quarantine each feed's rejected files and malformed lines, and return the tables by name."""
    quarantine_tables = {}
    for delivery in deliveries:
        quarantine_tables |= _name_quarantine_tables(
            delivery.feed.name, delivery.refused_files(), delivery.malformed_lines()
        )
    return _write_tables(store, quarantine_tables)


def _build_audit_report(feed_name: str, stats: DataFrame) -> DataFrame:
    files = stats.select(*FILE_ORDER, "status", "digest", *_LINE_COUNT_COLUMNS)
    originals = files.groupBy("digest").agg(
        F.min_by("file_id", F.struct(*FILE_ORDER)).alias("original"),
        F.count("*").alias("copies"),
    )
    return lookup(files, originals.filter("copies > 1"), ["digest"], "left").select(
        F.lit(feed_name).alias("feed"),
        "file_id",
        "status",
        *(F.col(name).cast("bigint") for name in _LINE_COUNT_COLUMNS),
        F.nullif("original", "file_id").alias("copy_of"),
    )


def _name_quarantine_tables(
    feed_name: str, files: DataFrame, lines: DataFrame
) -> dict[str, DataFrame]:
    return {f"refused_{feed_name}_files": files, f"malformed_{feed_name}_lines": lines}


def _write_tables(
    store: TableStore, dfs_by_name: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    tables = {Table.like(df, name): df for name, df in dfs_by_name.items()}
    with store.transaction():
        run_in_parallel(
            store.spark, lambda table: store.replace(table, tables[table]), tables
        )
    return {table.name: store.read(table) for table in tables}
