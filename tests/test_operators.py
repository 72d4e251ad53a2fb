"""Test the generic operators against plain Python or native Spark windows and joins."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import series
from tallyhouse.operators.aggregates import (
    group_mode,
    keep_first,
    keep_last,
    keep_modal_rows,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.filters import split_by_predicate
from tallyhouse.operators.joins import lookup, measure
from tallyhouse.operators.near_matches import find_one_edit_pairs
from tallyhouse.operators.ordering import (
    number_rows,
    partition_index,
    add_surrogate_key,
)
from tallyhouse.operators.reshape import unpivot_wide
from tallyhouse.session import session_settings
from tests.helpers import make_df, rows_of


def generate_skewed_keys(count: int, seed: int = 0) -> list:
    """Generate random keys where about a third are 0 and a sixth are null."""
    rng = random.Random(seed)
    return [
        rng.choice([0, 0, None, *rng.choices(range(1, 200), k=3)]) for _ in range(count)
    ]


def get_max_partition_share(df, partition_col) -> float:
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_keep_first_and_keep_last_preserve_full_rows_with_nulls(spark):
    rows = [("a", 1, 2, None), ("a", 2, 1, "x"), ("a", 1, 3, "y"), (None, 5, 5, "z")]
    df = make_df(
        spark, "key string, major int, minor int, value string", rows
    ).repartition(3)
    assert rows_of(keep_first(df, ["key"], ["major", "minor"])) == [rows[3], rows[0]]
    assert rows_of(keep_last(df, ["key"], ["major", "minor"])) == [rows[3], rows[1]]


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [("a", code) for code in (5, 5, 2, 2, None, None, None)] + [(None, 1)]
    df = make_df(spark, "name string, code int", rows)
    assert rows_of(group_mode(df, ["name"], "code")) == [("a", 2)]
    assert rows_of(keep_modal_rows(df, ["name"], "code")) == [("a", 2), ("a", 2)]


def test_split_by_predicate_preserves_all_rows(spark):
    df = make_df(spark, "n int", [(1,), (2,), (None,)])
    assert list(map(rows_of, split_by_predicate(df, df.n == 1))) == [
        [(1,)],
        [(None,), (2,)],
    ]


def test_unpivot_preserves_nulls_and_special_characters_in_column_names(spark):
    df = make_df(spark, "id int, `1/5/2021` string, `a.b` string", [(1, "x", None)])
    assert rows_of(unpivot_wide(df, ["id"], "k", "v")) == [
        (1, "1/5/2021", "x"),
        (1, "a.b", None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(spark, as_on_a_cluster, how):
    df = make_df(spark, "n int, key int", list(enumerate(generate_skewed_keys(2000))))
    lookup_rows = [(key, f"v{key}") for key in [None, 0, *range(0, 300, 2)]]
    lookup_df = make_df(spark, "key int, value string", lookup_rows)
    actual_df = lookup(df, lookup_df, ["key"], how)
    assert rows_of(actual_df) == rows_of(
        df.join(lookup_df, "key", how), *actual_df.columns
    )


@pytest.mark.parametrize(
    "columns", [["n", "key"], ["key"]], ids=["distinct rows", "exact copies"]
)
def test_salted_lookup_distributes_hot_key(spark, as_on_a_cluster, columns):
    df = make_df(spark, "n int, key int", list(enumerate(generate_skewed_keys(6000))))
    df = df.repartition(40, "n").select(*columns)
    lookup_df = make_df(spark, "key int, value int", [(key, key) for key in range(200)])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        joined_df = lookup(df, lookup_df, ["key"], "left").withColumn(
            "task", F.spark_partition_id()
        )
        assert get_max_partition_share(joined_df, "task") < 0.15


def test_string_length_counts_toward_broadcast_threshold(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "1KB"}
    ):
        assert measure(make_df(spark, "text string", [("x",)])).fits_broadcast
        assert not measure(
            make_df(spark, "text string", [("x" * 1024,)])
        ).fits_broadcast


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_surrogate_keys_follow_sort_order_for_any_partitioning(
    spark, as_on_a_cluster, partitions
):
    keys = generate_skewed_keys(500)
    df = make_df(spark, "key int", [(key,) for key in keys]).repartition(partitions)
    expected = list(
        enumerate(sorted(keys, key=lambda key: (key is None, key)), start=10)
    )
    assert rows_of(add_surrogate_key(df, "id", ["key"], start=10)) == expected


def test_number_rows_returns_requested_range(spark, as_on_a_cluster):
    numbering = number_rows(spark.range(1, 101), ["id"])
    assert numbering.count == 100
    for first, last in [(1, 1), (13, 77), (90, 500), (101, 200), (1, 0)]:
        expected = [(n, n) for n in range(first, min(last, 100) + 1)]
        assert rows_of(numbering.rows(first, last)) == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_range_partitioned_windows_match_native_windows(spark, as_on_a_cluster, keys):
    rows = [
        (key, n, n if n % 701 == 3 else None)
        for n, key in enumerate(generate_skewed_keys(3000))
    ]
    df = make_df(spark, "key int, n int, sparse int", rows)
    partitioned_df = series.range_partition_and_sort(df, keys, ["n"])
    assert get_max_partition_share(partitioned_df, partition_index()) < 0.25

    predicate = ~F.col("n").between(500, 2000)
    n = F.col("n")
    actual_df = series.apply_range_partitioned_windows(
        partitioned_df.filter(predicate),
        keys,
        before=series.lag(n),
        after=series.lead(n),
        known=series.last_non_null(F.col("sparse")),
        number=series.place(),
    )
    window = Window.partitionBy(*keys).orderBy(n)
    window_exprs = [
        F.lag(n),
        F.lead(n),
        F.last("sparse", ignorenulls=True),
        F.row_number(),
    ]
    expected_df = df.filter(predicate).select(
        n, *(expr.over(window) for expr in window_exprs)
    )
    assert rows_of(actual_df, "n", "before", "after", "known", "number") == rows_of(
        expected_df
    )


def test_as_of_join_matches_latest_version_at_or_before_event_time(
    spark, as_on_a_cluster
):
    events = [(n, key, n % 50) for n, key in enumerate(generate_skewed_keys(600))]
    versions = [
        (key, time, f"{key}@{time}") for key in (None, 0, 1, 2) for time in (10, 11, 40)
    ]
    joined_df = series.as_of_join(
        make_df(spark, "id int, key int, time int", events),
        make_df(spark, "key int, time int, label string", versions),
        ["key"],
        "time",
        "id",
    )

    def get_label_as_of(key, time):
        candidates = [
            v for v in versions if key is not None and v[0] == key and v[1] <= time
        ]
        return candidates[-1][2] if candidates else None

    assert rows_of(joined_df) == [
        (n, key, time, get_label_as_of(key, time)) for n, key, time in events
    ]


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    groups = [range(300), range(1000, 1200), range(-5, 0)]
    edges = [*itertools.pairwise(groups[0]), *((1000, n) for n in groups[1])]
    edges += [
        *itertools.pairwise(groups[2]),
        (-1, -5),
        (-5, -1),
        (5000, 5000),
        (None, 7),
    ]
    components_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert rows_of(members_df, "nodes") == sorted((list(group),) for group in groups)


def test_connected_components_plans_quickly_without_broadcast(spark, as_on_a_cluster):
    components_df = connected_components(spark.range(20).selectExpr("id", "id + 1"))
    assert rows_of(components_df.groupBy("component").count(), "count") == [(21,)]


def test_one_edit_pairs_match_brute_force_comparison(spark):
    names = [
        "".join(letters)
        for n in range(5)
        for letters in itertools.product("abñ", repeat=n)
    ]

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return any(b[:n] + b[n + 1 :] == a for n in range(len(b)))

    df = make_df(
        spark, "key int, name string", [(1, name) for name in names * 2] + [(2, "a")]
    )
    actual = [
        sorted(pair)
        for pair in rows_of(find_one_edit_pairs(df, ["key"], "name").drop("key"))
    ]
    expected = [
        sorted(pair)
        for pair in itertools.combinations(names, 2)
        if is_one_edit_apart(*pair)
    ]
    assert sorted(actual) == sorted(expected)
