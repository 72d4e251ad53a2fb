"""Size shuffle partitions by row count so that task size stays bounded as the input grows.

Spark sizes tasks by compressed bytes. Daily counts compress so well, and each sheet line explodes
into so many rows, that a normally sized task may have gigabytes to sort.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.filters import split_by_predicate

ROWS_PER_TASK_KEY = "spark.tallyhouse.rowsPerTask"

# Counting rows per hash bucket detects skew without collecting individual keys.
_NUM_BUCKETS = 4096


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the session's approximate limit on the narrow numeric rows that one task sorts."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "2000000"))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int | None:
    """Return the partition count for ``num_rows``, or None to let Spark choose if one is enough."""
    min_partitions = math.ceil(num_rows / get_rows_per_task(spark))
    return (
        max(min_partitions, spark.sparkContext.defaultParallelism)
        if min_partitions > 1
        else None
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str], num_rows: int) -> DataFrame:
    """Hash-partition by ``keys`` as needed for roughly ``num_rows`` rows. Assumes no hot keys."""
    num_partitions = estimate_num_partitions(df.sparkSession, num_rows)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    row_weight: int,
) -> DataFrame:
    """Aggregate by ``keys`` with bounded task size, counting each row as ``row_weight`` narrow rows.

    Rows are shuffled before aggregation, so scan tasks do not have to sort them. Only rows in
    hot key buckets are also pre-aggregated, which requires ``reducer`` to accept its own output
    as input.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    bucket_sizes = {
        bucket_id: count * row_weight
        for bucket_id, count in df.groupBy(bucket).count().collect()
    }
    total_size = sum(bucket_sizes.values())
    skew_threshold = max(
        get_rows_per_task(df.sparkSession), 2 * total_size / _NUM_BUCKETS
    )
    if hot_buckets := [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]:
        skewed_df, remaining_df = split_by_predicate(df, bucket.isin(hot_buckets))
        df = remaining_df.unionByName(reducer(skewed_df))
    return reducer(repartition_by_keys(df, keys, total_size))
