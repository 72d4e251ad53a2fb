"""Per-key deduplication and aggregation.

These operators use aggregations rather than window functions, so each task partially aggregates
its rows before the shuffle and a skewed key does not overload a single task.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.spreading import reduce_by_key


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weight: int | None = None
) -> DataFrame:
    """Keep the first row per key, sorted by the ``order`` columns, which must be non-null.

    For rows that are wide or expand into many rows, pass a ``weight`` as in ``reduce_by_key``.
    This bounds task size at the cost of an extra pass over the keys.
    """
    deduplicate = partial(_keep_one_per_key, keys=keys, order=order, pick=F.min_by)
    return reduce_by_key(df, keys, deduplicate, weight) if weight else deduplicate(df)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key, sorted by the ``order`` columns, which must be non-null."""
    return _keep_one_per_key(df, keys, order, F.max_by)


def group_mode(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent value per key, or the smallest on a tie. Nulls are ignored."""
    value_counts = df.dropna(subset=[*keys, column]).groupBy(*keys, column).count()
    return value_counts.groupBy(*keys).agg(
        F.min_by(column, F.struct(-F.col("count"), column)).alias(column)
    )


def keep_modal_rows(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Keep rows with their key's most frequent value. Other rows are dropped, not corrected."""
    return lookup(df, group_mode(df, keys, column), [*keys, column], "left_semi")


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    pick: Callable[[str, Column], Column],
) -> DataFrame:
    # Aggregating per column lets Spark prune unused columns and hash-aggregate numeric types.
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    agg_exprs = [
        pick(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
