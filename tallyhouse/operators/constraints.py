"""Relational constraint checks implemented as DataFrame queries.

Each check keeps all rows and adds non-null flag columns. A null value violates only the not-null
constraint.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import INT_MAX, INT_MIN
from tallyhouse.functions.conditions import all_of, any_of
from tallyhouse.operators.joins import (
    KeyCounts,
    Measured,
    count_keys,
    flag_possible_matches,
    lookup,
    measure,
)


@dataclass(frozen=True)
class Orphans:
    """Foreign ``keys`` missing from the parent table, and row ``counts`` for all foreign keys."""

    keys: Measured
    counts: KeyCounts


def check_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``has_null``: true if any of the columns is null."""
    return df.withColumn("has_null", any_of(F.col(name).isNull() for name in columns))


def check_domain(
    df: DataFrame, max_lengths: Mapping[str, int], int_columns: Iterable[str]
) -> DataFrame:
    """Add ``too_long`` for strings over their limit and ``out_of_range`` for 32-bit overflow."""
    return df.withColumns(
        {
            "too_long": any_of(
                F.length(name) > limit for name, limit in max_lengths.items()
            ),
            "out_of_range": any_of(
                ~F.col(name).between(INT_MIN, INT_MAX) for name in int_columns
            ),
        }
    )


def check_primary_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``repeated_key``: true if a row that sorts earlier by ``order`` has the same key."""
    sort_key = F.struct(*order)
    key_stats = df.groupBy(*keys).agg(
        F.min(sort_key).alias("_first"), F.count("*").alias("_rows")
    )
    joined = lookup(
        df, key_stats.filter(F.col("_rows") > 1).drop("_rows"), keys, "left"
    )
    return joined.withColumn("repeated_key", any_of([sort_key > F.col("_first")])).drop(
        "_first"
    )


def build_key_set(df: DataFrame, keys: Sequence[str]) -> Measured:
    """Return a table's distinct keys, measured for reuse across checks."""
    return measure(df.select(*keys).distinct())


def flag_known_keys(
    df: DataFrame, key_set: Measured, flag: str, counts: KeyCounts | None = None
) -> DataFrame:
    """Flag rows whose key is in ``key_set``, using its columns as the join keys."""
    joined = lookup(df, _with_flag(key_set, flag), key_set.df.columns, "left", counts)
    return joined.withColumn(flag, F.col(flag).isNotNull())


def find_orphans(
    df: DataFrame, parent_keys: Measured, counts: KeyCounts | None = None
) -> Orphans | None:
    """Anti-join distinct foreign keys to a large parent. Pass ``counts`` to avoid scanning ``df``.

    Return None if the parent is small enough to broadcast, since there is no shuffle to avoid.
    """
    if _with_flag(parent_keys, "_has_parent").fits_broadcast:
        return None
    keys = parent_keys.df.columns
    counts = counts or count_keys(df, keys)
    foreign_keys = counts.df.select(*keys).dropna()
    return Orphans(
        measure(foreign_keys.join(parent_keys.hinted(), keys, "left_anti")), counts
    )


def flag_possible_orphans(df: DataFrame, orphans: Orphans, flag: str) -> DataFrame:
    """Flag every orphan row without a shuffle. False positives are possible."""
    return flag_possible_matches(
        df, _with_flag(orphans.keys, flag), orphans.keys.df.columns, flag
    )


def check_foreign_key(
    df: DataFrame, parent_keys: Measured, orphans: Orphans | None = None
) -> DataFrame:
    """Add ``no_parent``: true if the row references a key missing from ``parent_keys``.

    If given ``orphans`` for ``df`` or a superset of it, join those instead of the full parent.
    """
    if orphans is not None:
        return flag_known_keys(df, orphans.keys, "no_parent", orphans.counts)
    has_foreign_key = all_of(F.col(name).isNotNull() for name in parent_keys.df.columns)
    flagged = flag_known_keys(df, parent_keys, "_has_parent")
    return flagged.withColumn(
        "no_parent", has_foreign_key & ~F.col("_has_parent")
    ).drop("_has_parent")


def _with_flag(keys: Measured, flag: str) -> Measured:
    return replace(keys, df=keys.df.withColumn(flag, F.lit(True)))
