"""Skew-aware joins that stay balanced when one key holds much of the data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from tallyhouse.functions.constants import quoted
from tallyhouse.operators.columns import select_named
from tallyhouse.operators.spreading import repartition_by_keys, estimate_num_partitions
from tallyhouse.scratch import checkpoint
from tallyhouse.session import get_broadcast_threshold, get_shuffle_partitions

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)
_FIELD_BYTES = 8

# Bloom filter sizing: keys per 64-bit word, and a word limit that keeps the filter broadcastable.
_KEYS_PER_WORD = 4
_MAX_WORDS = 2**20


@dataclass(frozen=True)
class Measured:
    """A DataFrame with measured rather than estimated size statistics."""

    df: DataFrame
    rows: int
    text_bytes: int = 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        size_bytes = (
            self.rows * _FIELD_BYTES * (len(self.df.columns) + 1) + self.text_bytes
        )
        return size_bytes <= get_broadcast_threshold(self.df.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits, or a sort-merge hint otherwise.

        This is sufficient when the other side cannot have hot keys. Otherwise use ``lookup``.
        """
        return self.df.hint("broadcast" if self.fits_broadcast else "merge")

    def renamed(self, *names: str) -> "Measured":
        """Return a copy with new column names and the same size statistics."""
        return Measured(self.df.toDF(*names), self.rows, self.text_bytes)


def measure(df: DataFrame) -> Measured:
    """Checkpoint a DataFrame and count its rows and variable-width bytes."""
    checkpointed = checkpoint(df)
    byte_sums = [
        F.sum(F.octet_length(F.col(field.name).cast("string")))
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    num_rows, *text_bytes = checkpointed.agg(F.count("*"), *byte_sums).first()
    return Measured(checkpointed, num_rows, sum(size or 0 for size in text_bytes))


@dataclass(frozen=True)
class KeyCounts:
    """The row ``count`` per key, along with the total row count."""

    df: DataFrame
    total: int


def count_keys(df: DataFrame, keys: Sequence[str]) -> KeyCounts:
    """Count the rows per key in a single pass."""
    counts = checkpoint(df.groupBy(*keys).count())
    return KeyCounts(counts, counts.agg(F.sum("count")).first()[0] or 0)


def lookup(
    df: DataFrame,
    table: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per key.

    The table is measured first and broadcast if it is small. Otherwise both sides are shuffled,
    with hot keys salted across many tasks. ``how`` is ``inner``, ``left``, ``left_semi``
    or ``left_anti``. The table's non-key columns follow those of ``df``.

    Pass precomputed ``counts`` for ``df``, or a superset of it, to skip the hot key detection pass.
    """
    if isinstance(table, DataFrame):
        table = measure(table)
    if table.fits_broadcast:
        joined = df.join(F.broadcast(table.df), list(keys), how)
    else:
        joined = _salted_join(df, table, keys, how, counts or count_keys(df, keys))
    return select_named(joined, dict.fromkeys([*df.columns, *joined.columns]))


def flag_possible_matches(
    df: DataFrame, table: Measured, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag rows whose key may be in ``table``, using a Bloom filter (false positives are possible).

    When few rows match a large table, this keeps most unmatched rows out of the join's shuffle.
    If the table can be broadcast there is no shuffle to reduce, so all rows are flagged.
    """
    if table.fits_broadcast:
        return df.withColumn(flag_col, F.lit(True))
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    num_words = min(table.rows // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = F.expr(f"pmod(shiftright(_hash, 18), {num_words})")
    bit_positions = (f"int(shiftright(_hash, {shift}) & 63)" for shift in (0, 6, 12))
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    table_hashes = table.df.select(key_hash.alias("_hash"))
    bloom = checkpoint(
        table_hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    hashed = df.withColumn("_hash", key_hash).withColumn("_word", word_index)
    probed = hashed.join(F.broadcast(bloom), "_word", "left")
    flagged = probed.withColumn(
        flag_col, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    )
    return flagged.drop("_hash", "_word", "_bits")


def possible_matches(df: DataFrame, table: Measured, keys: Sequence[str]) -> DataFrame:
    """Prefilter for an inner join, keeping the rows flagged by ``flag_possible_matches``."""
    return flag_possible_matches(df, table, keys, "_flag").filter("_flag").drop("_flag")


def attach_measures(
    df: DataFrame, key: str, measures: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join each named (key, value) table to ``df`` as a column; unmatched keys get null."""
    for name, measure_df in measures.items():
        df = lookup(df, measure_df.toDF(key, name), [key], "left")
    return df


def _salted_join(
    df: DataFrame, table: Measured, keys: Sequence[str], how: str, counts: KeyCounts
) -> DataFrame:
    total_rows = counts.total or 1
    salt_counts = F.broadcast(_hot_key_salt_counts(counts.df, keys, total_rows))

    def with_salt_counts(side: DataFrame) -> DataFrame:
        # Structs containing nulls compare as equal, so a hot null key is salted too.
        joined = side.withColumn("_key", F.struct(*keys)).join(
            salt_counts, "_key", "left"
        )
        return joined.drop("_key").fillna({"_shares": 1})

    # The salt is deterministic across task retries. The partition ID also spreads exact duplicates.
    fixed_width_cols = [
        quoted(f.name) for f in df.schema if isinstance(f.dataType, _FIXED_WIDTH_TYPES)
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *fixed_width_cols), "_shares")
    salted = with_salt_counts(df).withColumn("_salt", salt)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    replicated = (
        with_salt_counts(table.df).withColumn("_salt", all_salts).drop("_shares")
    )
    salted_keys = [*keys, "_salt"]
    salted, replicated = (
        repartition_by_keys(side, salted_keys, total_rows + table.rows)
        for side in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), salted_keys, how).drop(
        "_salt", "_shares"
    )


def _hot_key_salt_counts(
    counts: DataFrame, keys: Sequence[str], total_rows: int
) -> DataFrame:
    """Return salt counts for keys needing multiple tasks. There are fewer such keys than tasks."""
    num_tasks = max(
        get_shuffle_partitions(counts.sparkSession),
        estimate_num_partitions(counts.sparkSession, total_rows) or 1,
    )
    salt_count = F.ceil(F.col("count") * num_tasks / total_rows)
    return counts.filter(salt_count > 1).select(
        F.struct(*keys).alias("_key"), salt_count.alias("_shares")
    )
