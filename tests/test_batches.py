"""Test that validating all batches at once is equivalent to inserting them sequentially."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.operators.batches import Constraints, assign_batches, atomic_batches
from tallyhouse.operators.constraints import build_key_set
from tests.helpers import make_df, rows_of


def simulate_sequential_inserts(rows, size, stored):
    """Return each row's 1-based position among the accepted rows, or its rejection reason."""
    stored = set(stored)
    outcomes = []
    accepted_count = 0
    for start in range(0, len(rows), size):
        batch_keys, reasons = set(), []
        for key, value in rows[start : start + size]:
            duplicate_reason = "repeated_key" if key in stored | batch_keys else None
            reasons.append("null_value" if value is None else duplicate_reason)
            batch_keys.add(key)
        if any(reasons):
            outcomes += [reason or "batch_mate" for reason in reasons]
        else:
            outcomes += range(accepted_count + 1, accepted_count + len(batch_keys) + 1)
            stored = stored | batch_keys
            accepted_count = accepted_count + len(batch_keys)
    return outcomes


def assert_matches_sequential_inserts(spark, rows, size, stored=()):
    numbered_df = make_df(
        spark,
        "row_no bigint, key int, value int",
        [(n, *row) for n, row in enumerate(rows, 1)],
    )
    stored_keys = build_key_set(
        make_df(spark, "key int", [(key,) for key in stored]), ["key"]
    )
    constraints = Constraints(not_null=["value"], key="key", stored_keys=stored_keys)
    result = atomic_batches(numbered_df, constraints, size)
    accepted = rows_of(result.accepted, "row_no", "accepted_no")
    rejected = rows_of(result.rejected, "row_no", "reason")
    assert [
        outcome for _, outcome in sorted(accepted + rejected)
    ] == simulate_sequential_inserts(rows, size, stored)
    assert (result.rows_accepted, result.rows_rejected) == (
        len(accepted),
        len(rejected),
    )


def test_keys_from_failed_batch_can_be_inserted_later(spark):
    rows = [(1, None), (2, 0), (2, 0), (3, 0)]
    assert simulate_sequential_inserts(rows, 2, ()) == [
        "null_value",
        "batch_mate",
        1,
        2,
    ]
    assert_matches_sequential_inserts(spark, rows, size=2)


def test_batches_with_chained_key_conflicts_alternately_commit_and_fail(
    spark, as_on_a_cluster
):
    rows = [((n + 1) // 2, None if n == 61 else 0) for n in range(100)]
    assert_matches_sequential_inserts(spark, rows, size=2)


@pytest.mark.parametrize("size", [1, 2, 3])
def test_duplicate_key_spanning_many_batches(spark, size):
    keys = [*range(size - 1), *[50] * (5 * size + 2), *range(51, 60)]
    assert_matches_sequential_inserts(
        spark, [(key, 0) for key in keys], size, stored=[57]
    )


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 40), st.sampled_from([0] * 9 + [None])), min_size=40
    ),
    size=st.integers(1, 4),
    stored=st.sets(st.integers(0, 40), max_size=3),
)
def test_arbitrary_rows_match_sequential_inserts(spark, rows, size, stored):
    assert_matches_sequential_inserts(
        spark, sorted(rows, key=lambda row: row[0]), size, stored
    )


@pytest.mark.parametrize("spacing", [1, 1_000_003], ids=["adjacent", "far apart"])
def test_accepted_rows_are_numbered_consecutively_across_batches(spark, spacing):
    df = spark.range(1, 601).selectExpr(
        "id", f"id * {spacing} row_no", "nullif(id % 3, 0) value"
    )
    result = atomic_batches(df, Constraints(not_null=["value"]), size=1)
    expected_ids = [n for n in range(1, 601) if n % 3]
    assert rows_of(result.accepted, "accepted_no", "id") == list(
        enumerate(expected_ids, 1)
    )


def test_rejects_zero_batch_size(spark):
    with pytest.raises(ValueError, match="at least one row"):
        assign_batches(spark.range(1), 0)
