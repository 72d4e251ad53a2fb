"""Window operators over each key's ordered rows.

A window sends all rows of a key to one task. That suits a daily series, whose size is bounded by
its date range. An event log is unbounded, so it is split into evenly sized range partitions: the
window runs within each partition, and keys that span partitions carry over a summary of the others.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import (
    POSITION,
    partition_index,
    is_partition_start,
    with_positions,
)
from tallyhouse.scratch import stage


def forward_fill(
    df: DataFrame, columns: Iterable[str], order: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Fill nulls in a daily series with the last non-null value. Leading nulls are preserved."""
    window = _cumulative_window(
        Window.partitionBy(*keys).orderBy(*order), Window.currentRow
    )
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in columns}
    )


@dataclass(frozen=True)
class PartitionedWindow:
    """A window function that can be computed per range partition and then combined."""

    inside: Callable[[WindowSpec], Column]
    """Computes the local value over a key's rows within one partition."""
    summary: Column
    """The aggregate of those rows that other partitions need."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a partition's carry-over value from the summaries of the key's other partitions."""
    combine: Callable[[Column, Column], Column] = F.coalesce
    """Combines the local value with the carry-over value, which may be null."""


def lag(value: Column) -> PartitionedWindow:
    """Return ``value`` from the key's previous row. It must be non-null; a struct always is."""
    return PartitionedWindow(
        inside=lambda window: F.lag(value).over(window),
        summary=F.max_by(value, POSITION),
        across=lambda last, window: F.lag(last).over(window),
    )


def lead(value: Column) -> PartitionedWindow:
    """Return ``value`` from the key's next row. It must be non-null."""
    return PartitionedWindow(
        inside=lambda window: F.lead(value).over(window),
        summary=F.min_by(value, POSITION),
        across=lambda first, window: F.lead(first).over(window),
    )


def last_non_null(value: Column) -> PartitionedWindow:
    """Return the key's last non-null value, up to and including the current row."""
    return PartitionedWindow(
        inside=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, Window.currentRow)
        ),
        summary=F.max_by(value, F.when(value.isNotNull(), F.col(POSITION))),
        across=lambda last, window: F.last(last, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
    )


def place() -> PartitionedWindow:
    """Return the one-based row number within each key."""
    return PartitionedWindow(
        inside=lambda window: F.row_number().over(window),
        summary=F.count("*"),
        across=lambda count, window: F.sum(count).over(_cumulative_window(window, -1)),
        combine=lambda local_row_no, offset: local_row_no
        + F.coalesce(offset, F.lit(0)),
    )


def range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort by ``keys`` and ``order`` and stage the result for ``apply_range_partitioned_windows``.

    A key can span partitions only if it is the first key in one. Such keys are flagged by hash.
    """
    staged = stage(with_positions(df, [*keys, *order]))
    key_hash = F.xxhash64(F.lit(0), *keys)
    boundary_hashes = {
        row[0] for row in staged.filter(is_partition_start()).select(key_hash).collect()
    }
    return staged.withColumn("_may_span", key_hash.isin(boundary_hashes))


def apply_range_partitioned_windows(
    df: DataFrame, keys: Sequence[str], **windows: PartitionedWindow
) -> DataFrame:
    """Add a column per window to the (optionally filtered) output of ``range_partition_and_sort``."""
    indexed = df.withColumn("_slice", partition_index())
    local_window = Window.partitionBy(*keys, "_slice").orderBy(POSITION)
    local_results = indexed.withColumns(
        {name: w.inside(local_window) for name, w in windows.items()}
    )
    # Only a partition's first and last keys can span partitions, so this has two rows per partition.
    carry_over = F.broadcast(_inherited(indexed.filter("_may_span"), keys, windows))
    joined = local_results.withColumn("_part", F.struct(*keys, "_slice")).join(
        carry_over, "_part", "left"
    )
    combined_cols = {
        n: w.combine(F.col(n), F.col("_inherited")[n]) for n, w in windows.items()
    }
    return joined.withColumns(combined_cols).drop("_slice", "_part", "_inherited")


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_id_col: str,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event's ``time_col``.

    ``versions`` must have at most one row per key and time. Unmatched events get nulls.
    """
    attributes = [name for name in versions.columns if name not in (*keys, time_col)]
    packed = versions.dropna(subset=[*keys, time_col]).select(
        *keys,
        time_col,
        F.struct(*attributes).alias("_version"),
        F.lit(False).alias("_is_event")
    )
    combined = events.withColumn("_is_event", F.lit(True)).unionByName(
        packed, allowMissingColumns=True
    )
    partitioned = range_partition_and_sort(
        combined, keys, [time_col, "_is_event", event_id_col]
    )
    filled = apply_range_partitioned_windows(
        partitioned, keys, _in_force=last_non_null(F.col("_version"))
    )
    return filled.filter("_is_event").select(*events.columns, "_in_force.*")


def _inherited(
    df: DataFrame, keys: Sequence[str], windows: dict[str, PartitionedWindow]
) -> DataFrame:
    summaries = df.groupBy(*keys, "_slice").agg(
        *(w.summary.alias(n) for n, w in windows.items())
    )
    key_window = Window.partitionBy(*keys)
    carry_over_cols = [
        w.across(F.col(n), key_window.orderBy("_slice")).alias(n)
        for n, w in windows.items()
    ]
    return summaries.coalesce(1).select(
        F.struct(*keys, "_slice").alias("_part"),
        F.struct(*carry_over_cols).alias("_inherited"),
    )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
