"""Atomic batch loading: one invalid row causes its entire batch to be rejected.

The result matches inserting the batches into a database sequentially, one transaction per batch.
Here, all batches are validated at once, before anything is written.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import any_of, first_matching_condition
from tallyhouse.operators.constraints import (
    Orphans,
    check_domain,
    check_foreign_key,
    check_not_null,
    find_orphans,
    flag_known_keys,
    flag_possible_orphans,
)
from tallyhouse.operators.filters import split_by_predicate
from tallyhouse.operators.joins import KeyCounts, Measured, lookup
from tallyhouse.operators.ordering import ROW_NO, Offsets
from tallyhouse.operators.spreading import repartition_by_keys
from tallyhouse.scratch import checkpoint, stage

BATCH_ID = "batch_id"
REASON = "reason"
ACCEPTED_NO = "accepted_no"
TOTAL = "total"

# Rejection reason for each violation flag, highest precedence first.
_REASONS = {
    "has_null": "null_value",
    "too_long": "too_long",
    "out_of_range": "out_of_range",
    "repeated_key": "repeated_key",
    "no_parent": "no_parent",
}

# A batch group (``_stretch``) is 64 consecutive batches, whose statuses fit in one 64-bit mask.
_BATCH_GROUP = f"{BATCH_ID} div 64"
_INDEX_IN_GROUP = f"int({BATCH_ID} & 63)"
# Approximate rows per block: the range of batch groups that one task logs and aggregates.
_ROWS_PER_BLOCK = 2**24
_LOG_COLUMNS = (BATCH_ID, "n_rows", "bad_rows", "inserted")


@dataclass(frozen=True)
class Constraints:
    """Constraints that incoming rows must satisfy to be inserted into a table."""

    not_null: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    int_columns: Sequence[str] = ()
    key: str | None = None
    """Unique key column supplied by the input. Rows must be numbered in key order."""
    stored_keys: Measured | None = None
    """Values of ``key`` that already exist in the table."""
    parent_keys: Measured | None = None
    """Keys of the parent table, named after the input's foreign key columns."""


@dataclass(frozen=True)
class LoadResult:
    """The batch log, accepted rows and rejected rows of a table load."""

    log: DataFrame
    """One row per batch, in the format returned by ``batch_log``."""
    accepted: DataFrame
    """Rows of the inserted batches, with a consecutive ``accepted_no`` starting at 1."""
    rejected: DataFrame
    """Rows of the failed batches with a ``reason``, which is ``batch_mate`` for valid rows."""
    rows_accepted: int
    rows_rejected: int


def assign_batches(numbered: DataFrame, size: int) -> DataFrame:
    """Assign each row a 1-based ``batch_id`` from its ``row_no``."""
    if size < 1:
        raise ValueError(f"a batch holds at least one row, not {size}")
    return numbered.withColumn(BATCH_ID, F.expr(f"({ROW_NO} - 1) div {size} + 1"))


def find_violations(
    batched: DataFrame, constraints: Constraints, orphans: Orphans | None = None
) -> DataFrame:
    """Add ``reason``: the first constraint that the row violates, or null if it is valid."""
    df = check_not_null(batched, constraints.not_null)
    df = check_domain(df, constraints.max_lengths, constraints.int_columns)
    if constraints.parent_keys is not None:
        df = check_foreign_key(df, constraints.parent_keys, orphans)
    if constraints.key is not None:
        df = _flag_duplicate_keys(df, constraints.key, constraints.stored_keys)
    return df.select(*batched.columns, _rejection_reason(df).alias(REASON))


def is_batch_valid(reason: Column) -> Column:
    """Return a condition that is true when no row in the same batch has a rejection reason."""
    return F.count(reason).over(Window.partitionBy(BATCH_ID)) == 0


def batch_log(checked: DataFrame, row_count: int, size: int) -> DataFrame:
    """Return each batch's size, invalid row count and status from ``find_violations`` output.

    Rows must be numbered 1 to ``row_count``. Batch sizes are derived from that numbering, so only
    batches with an invalid row are shuffled.
    """
    n_batches = (row_count + size - 1) // size
    batch_id = F.col(BATCH_ID)
    start = F.col("_stretch") * 64
    failed = checked.dropna(subset=[REASON]).groupBy(BATCH_ID).count()
    violations = failed.groupBy(F.expr(_BATCH_GROUP).alias("_stretch")).agg(
        F.map_from_entries(F.collect_list(F.struct(BATCH_ID, "count"))).alias("_faults")
    )
    groups = checked.sparkSession.range(n_batches // 64 + 1).toDF("_stretch")
    all_batches = (
        groups.join(violations.hint("merge"), "_stretch", "left")
        .withColumn(BATCH_ID, F.explode(F.sequence(start, start + 63)))
        .filter(batch_id.between(1, n_batches))
    )
    log = all_batches.select(
        BATCH_ID,
        F.least(row_count - (batch_id - 1) * size, F.lit(size)).alias("n_rows"),
        F.zeroifnull(F.try_element_at("_faults", batch_id)).alias("bad_rows"),
    )
    return log.withColumn("inserted", F.col("bad_rows") == 0)


def atomic_batches(
    numbered: DataFrame,
    constraints: Constraints,
    size: int,
    row_range: range | None = None,
    foreign_key_counts: KeyCounts | None = None,
) -> LoadResult:
    """Accept or reject rows in atomic batches of ``size``. The input may omit whole batches.

    If no batch is missing, pass the row numbers as ``row_range`` to skip counting rows per batch.
    Pass ``foreign_key_counts`` covering all input rows to skip the scan for referenced parent keys.
    """
    batched = assign_batches(numbered, size)
    orphans = None
    if constraints.parent_keys is not None and constraints.key is None:
        orphans = find_orphans(batched, constraints.parent_keys, foreign_key_counts)
    candidates = (
        batched
        if orphans is None
        else _find_candidate_violations(batched, constraints, orphans)
    )
    checked = find_violations(candidates, constraints, orphans)
    spark = numbered.sparkSession
    sizes = (
        _count_batch_sizes(batched)
        if row_range is None
        else _derive_batch_sizes(spark, row_range, size)
    )
    log = checkpoint(_build_cumulative_log(_build_batch_counts(sizes, checked), size))
    batch_status, rows_accepted, rows_rejected = _build_batch_status(log)

    # Without a unique key, rows are validated independently, so only rejected rows need a recheck.
    input_df = checked if constraints.key else batched
    classified = _with_accepted_no(
        input_df, batch_status, size, rows_accepted + rows_rejected
    )
    accepted, failed = split_by_predicate(classified, F.col(ACCEPTED_NO).isNotNull())
    rejected = (
        failed if constraints.key else find_violations(failed, constraints, orphans)
    )
    return LoadResult(
        log.select(*_LOG_COLUMNS),
        accepted.drop(REASON),
        rejected.drop(ACCEPTED_NO).fillna({REASON: "batch_mate"}),
        rows_accepted,
        rows_rejected,
    )


def build_load_report(log: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Roll up a batch log by ``table_name``, plus a ``total``. Tables without batches get zeros."""
    names = F.lit(list(table_names))
    tables = log.sparkSession.range(1).select(F.explode(names).alias("table_name"))
    batches = log.unionByName(tables, allowMissingColumns=True).fillna({"n_rows": 0})
    inserted = F.col("inserted")
    report = batches.rollup("table_name").agg(
        F.sum("n_rows").alias("rows_offered"),
        F.sum(F.when(inserted, F.col("n_rows")).otherwise(0)).alias("rows_loaded"),
        F.count_if(inserted).alias("batches_inserted"),
        F.count_if(~inserted).alias("batches_failed"),
    )
    sort_key = F.array_position(names, F.col("table_name"))
    # With one row per table, a distributed sort would only add overhead.
    ordered = report.coalesce(1).sortWithinPartitions(sort_key.asc_nulls_last())
    return ordered.fillna({"table_name": TOTAL})


def _find_candidate_violations(
    batched: DataFrame, constraints: Constraints, orphans: Orphans
) -> DataFrame:
    """Prefilter to a superset of the invalid rows, so the orphan join never shuffles the rest."""
    checked = find_violations(batched, replace(constraints, parent_keys=None))
    flagged = flag_possible_orphans(checked, orphans, "_may_be_orphan")
    candidates = flagged.filter(F.col("_may_be_orphan") | F.col(REASON).isNotNull())
    return candidates.select(*batched.columns)


def _count_batch_sizes(batched: DataFrame) -> DataFrame:
    # Constraint checks may shuffle, so count while each batch's rows are still co-located.
    return batched.groupBy(BATCH_ID).agg(F.count("*").alias("n_rows"))


def _derive_batch_sizes(spark: SparkSession, row_range: range, size: int) -> DataFrame:
    starts = spark.range(
        row_range.start, row_range.stop, size, len(row_range) // _ROWS_PER_BLOCK + 1
    )
    n_rows = F.least(row_range.stop - F.col(ROW_NO), F.lit(size))
    return assign_batches(starts.toDF(ROW_NO), size).select(
        BATCH_ID, n_rows.alias("n_rows")
    )


def _build_batch_counts(sizes: DataFrame, checked: DataFrame) -> DataFrame:
    """Union the size of each batch with the rejection reason of each invalid row."""
    violations = checked.dropna(subset=[REASON]).select(BATCH_ID, REASON)
    return sizes.unionByName(violations, allowMissingColumns=True)


def _aggregate_counts(counts: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = F.sum("n_rows").alias("n_rows"), F.count(REASON).alias("bad_rows")
    return (
        counts.groupBy(*keys)
        .agg(*agg_exprs)
        .withColumn("inserted", F.col("bad_rows") == 0)
    )


def _build_cumulative_log(counts: DataFrame, size: int) -> DataFrame:
    """Build the batch log with running totals per block, using a single shuffle."""
    block_id = F.expr(f"int(_stretch div {math.ceil(_ROWS_PER_BLOCK / (64 * size))})")
    keyed = counts.withColumn("_stretch", F.expr(_BATCH_GROUP)).withColumn(
        "_block", block_id
    )
    log = _aggregate_counts(keyed.repartition("_block"), "_block", "_stretch", BATCH_ID)

    inserted = F.col("inserted")
    n_rows = F.col("n_rows")
    group_id = F.col("_stretch")
    n_accepted = F.when(inserted, n_rows).otherwise(0)
    bitmask = F.expr(f"bit_or(shiftleft(bigint(inserted), {_INDEX_IN_GROUP}))")
    block_window = Window.partitionBy("_block").orderBy(group_id, BATCH_ID)
    group_window = Window.partitionBy("_block", group_id).orderBy(BATCH_ID)
    return log.withColumns(
        {
            "_inserted": bitmask.over(group_window),
            "_before": F.sum(n_accepted).over(block_window)
            - F.sum(n_accepted).over(group_window),
            "_accepted": F.sum(n_accepted).over(block_window),
            "_rejected": F.sum(n_rows - n_accepted).over(block_window),
            "_stretches": group_id - F.first(group_id).over(block_window) + 1,
            "_next_stretch": F.lead(group_id).over(block_window),
        }
    )


def _build_batch_status(log: DataFrame) -> tuple[Measured, int, int]:
    """Compact the cumulative log into a lookup table, plus accepted and rejected row counts.

    Each batch group has a bitmask of ``_inserted`` batches and the number of rows accepted
    ``_before`` the group.
    """
    blocks = log.filter(F.col("_next_stretch").isNull()).collect()
    offsets = Offsets({block["_block"]: block["_accepted"] for block in blocks})
    group_offset = offsets.before(F.col("_block")) + F.col("_before")
    groups = log.filter(~F.col("_next_stretch").eqNullSafe(F.col("_stretch")))
    batch_status = Measured(
        groups.select("_stretch", "_inserted", group_offset.alias("_before")),
        rows=sum(block["_stretches"] for block in blocks),
    )
    return batch_status, offsets.total, sum(block["_rejected"] for block in blocks)


def _with_accepted_no(
    df: DataFrame, batch_status: Measured, size: int, row_count: int
) -> DataFrame:
    """Add ``accepted_no``: the row's position among accepted rows, or null if its batch fails."""
    is_inserted = F.bit_get("_inserted", F.expr(_INDEX_IN_GROUP)) == 1
    # Shift out later batches to count only this batch and earlier ones. Earlier batches are full.
    inserted_count = F.expr(f"bit_count(shiftleft(_inserted, 63 - {_INDEX_IN_GROUP}))")
    batch_offset = F.col("_before") + (inserted_count - 1).cast("bigint") * size
    accepted_no = F.when(is_inserted, batch_offset + (F.col(ROW_NO) - 1) % size + 1)
    keyed, groups = (
        df.withColumn("_stretch", F.expr(_BATCH_GROUP)),
        batch_status.hinted(),
    )
    if not batch_status.fits_broadcast:
        keyed, groups = (
            repartition_by_keys(side, ["_stretch"], row_count)
            for side in (keyed, groups)
        )
    joined = keyed.join(groups, "_stretch")
    classified = joined.select(*df.columns, accepted_no.alias(ACCEPTED_NO))
    # Accepted and rejected rows are written separately, so stage them to avoid shuffling twice.
    return classified if batch_status.fits_broadcast else stage(classified)


def _rejection_reason(df: DataFrame) -> Column:
    flags = [flag for flag in _REASONS if flag in df.columns]
    return first_matching_condition(**{_REASONS[flag]: F.col(flag) for flag in flags})


def _flag_duplicate_keys(
    df: DataFrame, key: str, stored_keys: Measured | None
) -> DataFrame:
    """Add ``repeated_key``: the key occurs earlier in the batch or exists at insert time."""
    is_duplicate = F.lag(key).over(
        Window.partitionBy(BATCH_ID).orderBy(ROW_NO)
    ) == F.col(key)
    if stored_keys is not None:
        df = flag_known_keys(df, stored_keys, "_stored")
        is_duplicate |= F.col("_stored")
    df = df.withColumn("repeated_key", is_duplicate)
    df = checkpoint(df.withColumn("_sound", is_batch_valid(_rejection_reason(df))))

    valid_batch_id = F.when(F.col("_sound"), F.col(BATCH_ID))
    batch_ranges = df.groupBy(key).agg(
        F.min(valid_batch_id).alias("first_claim"),
        F.max(valid_batch_id).alias("last_claim"),
        F.max(BATCH_ID).alias("last_batch"),
    )
    shared_keys = batch_ranges.filter(F.col("first_claim") < F.col("last_batch"))
    if shared_keys.isEmpty():
        return df
    df = lookup(df, _resolve_key_owners(checkpoint(shared_keys), key), [key], "left")
    already_inserted = F.col("_owner") < F.col(BATCH_ID)
    return df.withColumn(
        "repeated_key", any_of([F.col("repeated_key"), already_inserted])
    )


def _resolve_key_owners(shared_keys: DataFrame, key: str) -> DataFrame:
    """For each key that spans batches, return the batch that inserts it, or null if none does.

    The first valid batch with the key inserts it, unless that batch conflicts on another key. The
    key is then available to the next valid batch, which is the last because rows are sorted by key.
    """
    first = F.col("first_claim")
    last = F.col("last_claim")
    conflicts = shared_keys.filter(first < last).select(
        last.alias(BATCH_ID), first.alias("rival")
    )
    rejected = _find_conflict_rejections(conflicts).select(
        F.col(BATCH_ID).alias("first_claim"), "lost"
    )
    owner = F.when(F.col("lost").isNull(), first).when(first < last, last)
    return shared_keys.join(rejected, "first_claim", "left").select(
        key, owner.alias("_owner")
    )


def _find_conflict_rejections(conflicts: DataFrame) -> DataFrame:
    """Return the batches rejected because an earlier batch (``rival``) inserts the same key.

    Conflicts can form a chain, along which batches alternate between inserted and rejected.
    Pointer jumping doubles the lookback on each pass, so a chain of n batches takes log n passes.
    """
    chains = conflicts.withColumn("lost", F.lit(True))
    while True:
        predecessors = chains.toDF("rival", "_further", "_flips")
        joined = chains.join(predecessors, "rival", "left")
        if joined.filter(F.col("_further").isNotNull()).isEmpty():
            return chains.filter("lost")
        chains = stage(
            joined.select(
                BATCH_ID,
                F.coalesce("_further", "rival").alias("rival"),
                (F.col("lost") != any_of([F.col("_flips")])).alias("lost"),
            )
        )
