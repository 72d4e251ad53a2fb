"""Consecutive global row numbers, without shuffling all rows to a single partition.

Rows are range-partitioned, sorted and staged with a position that encodes the partition index and
the row index within it. A row's number is that index offset by the sizes of earlier partitions.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.constants import constant_array
from tallyhouse.operators.spreading import estimate_num_partitions
from tallyhouse.scratch import stage

POSITION = "_position"
ROW_NO = "row_no"

# monotonically_increasing_id stores the row index in these low bits and the partition ID above them.
_ROW_INDEX_BITS = 33


def sort_rows(df: DataFrame, order: Sequence[str], num_rows: int = 0) -> DataFrame:
    """Sort ascending with nulls last, comparing strings by code point.

    If given, the approximate ``num_rows`` determines the number of range partitions.
    """
    sort_cols = [F.asc_nulls_last(name) for name in order]
    if num_partitions := estimate_num_partitions(df.sparkSession, num_rows):
        return df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
    return df.orderBy(*sort_cols)


def with_positions(df: DataFrame, order: Sequence[str], num_rows: int = 0) -> DataFrame:
    """Sort the rows and add the position column.

    Range boundaries are sampled, so materialize the result before reading it more than once.
    """
    return sort_rows(df, order, num_rows).withColumn(
        POSITION, F.monotonically_increasing_id()
    )


def partition_index() -> Column:
    """Extract the zero-based partition index from the position column."""
    return F.shiftright(POSITION, _ROW_INDEX_BITS).cast("int")


def is_partition_start() -> Column:
    """Return whether a row is the first in its partition, based on the position column."""
    return F.col(POSITION).bitwiseAND(2**_ROW_INDEX_BITS - 1) == 0


class Offsets:
    """Cumulative start offsets for a sequence of zero-indexed partitions."""

    def __init__(self, sizes: Mapping[int, int]):
        partitions = range(max(sizes, default=0) + 1)
        self._starts = list(
            accumulate((sizes.get(partition, 0) for partition in partitions), initial=0)
        )

    @property
    def total(self) -> int:
        """The total size of all partitions."""
        return self._starts[-1]

    def before(self, partition: Column) -> Column:
        """Return the total size of the partitions preceding ``partition``."""
        return constant_array(self._starts, "bigint")[partition]

    def locate(self, index: int) -> tuple[int, int]:
        """Map a global index to its partition and the index within it, all zero-based."""
        partition = bisect_right(self._starts, index) - 1
        return partition, index - self._starts[partition]


class Numbering:
    """Row numbers 1 to ``count`` for a DataFrame materialized with the position column."""

    def __init__(self, stored: DataFrame, partition_sizes: Mapping[int, int]):
        self._stored = stored
        self._offsets = Offsets(partition_sizes)
        self.count = self._offsets.total

    def rows(self, first: int = 1, last: int | None = None) -> DataFrame:
        """Return rows ``first`` to ``last`` with ``row_no``, pushing the filter down to the scan."""
        position = F.col(POSITION)
        in_range = position >= self._position_of(first)
        if last is not None:
            in_range &= position <= self._position_of(last)
        row_no = (
            self._offsets.before(partition_index())
            + position.bitwiseAND(2**_ROW_INDEX_BITS - 1)
            + 1
        )
        return self._stored.filter(in_range).withColumn(ROW_NO, row_no).drop(POSITION)

    def _position_of(self, row_no: int) -> int:
        partition, row_index = self._offsets.locate(row_no - 1)
        return (partition << _ROW_INDEX_BITS) + row_index


def build_numberings(tables: Sequence[DataFrame]) -> list[Numbering]:
    """Build a ``Numbering`` for each table materialized with positions, in a single pass."""
    partition_dfs = [
        df.select(F.lit(i).alias("table"), partition_index())
        for i, df in enumerate(tables)
    ]
    partition_sizes = [{} for _ in tables]
    if partition_dfs:
        combined = reduce(DataFrame.union, partition_dfs).toDF("table", "slice")
        for table_index, partition, size in (
            combined.groupBy("table", "slice").count().collect()
        ):
            partition_sizes[table_index][partition] = size
    return list(map(Numbering, tables, partition_sizes))


def number_rows(df: DataFrame, order: Sequence[str], num_rows: int = 0) -> Numbering:
    """Number rows by ``order``. Tied rows get consecutive numbers and share a partition."""
    return build_numberings([stage(with_positions(df, order, num_rows))])[0]


def add_surrogate_key(
    df: DataFrame, name: str, order: Sequence[str], start: int = 1
) -> DataFrame:
    """Prepend a gapless surrogate key column, counting from ``start`` in the given ``order``."""
    numbered = number_rows(df, order).rows()
    return numbered.select((F.col(ROW_NO) + (start - 1)).alias(name), *df.columns)
