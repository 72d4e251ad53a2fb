import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import (
    plan_mix,
    schedules_by_name,
    schedules_round_robin,
    training_order,
    word_count,
)
from tallyhouse.session import session_settings
from tests.helpers import make_df, rows_of
from tests.llm.corpus import make_df_with_conflicting_columns

DOC_SIZE_SCHEMA = "doc_id bigint, source string, words bigint"


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"B": 100, "a": 1000, "é": 400, None: 1500}
    rows = [
        (n, source, 10) for source, size in sizes.items() for n in range(size // 10)
    ]
    schedules = schedules_round_robin([3], [1], [2])
    plan = plan_mix(
        make_df(spark, DOC_SIZE_SCHEMA, rows), F.col("words"), schedules, 1.5, 2
    ).collect()
    # Of the 4500 budget, B is capped at 200, then é at 800. The other two split 3500 at 1:3.
    targets = {"B": 200, "a": 875, "é": 800, None: 2625}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        epochs = [len(row.positions) for row in plan if row.source == source]
        assert abs(10 * sum(epochs) - target) <= 5
        assert max(epochs) <= min(2, min(epochs) + 1)


def test_training_order_follows_source_schedules(spark, as_on_a_cluster):
    rows = [
        (n, source, 1) for source in ("rising", "late", "unnamed") for n in range(1000)
    ]
    schedules = schedules_by_name({"rising": (0, 2), "late": (0, 0, 4)})
    plan = plan_mix(
        make_df(spark, DOC_SIZE_SCHEMA, rows), F.col("words"), schedules, budget=0.4
    )
    ordered_rows = training_order(plan).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    for progress, expected in {
        0.5: (150, 0),
        0.75: (337.5, 150),
        1: (600, 600),
    }.items():
        counts = Counter(row.source for row in ordered_rows if row.position <= progress)
        assert (counts["rising"], counts["late"], counts["unnamed"]) == pytest.approx(
            (*expected, 0), abs=0.5
        )


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(spark):
    rng = random.Random(1)
    rows = [(n, rng.choice("aaabc"), rng.randint(0, 500)) for n in range(2000)]

    def run_mix(n_partitions: int) -> list[tuple]:
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            docs = make_df(spark, DOC_SIZE_SCHEMA, rows).repartition(n_partitions)
            ordered_df = training_order(
                plan_mix(docs, F.col("words"), schedules_round_robin((1, 2)), 1, 3)
            )
            assert (
                "Python"
                not in ordered_df._jdf.queryExecution().executedPlan().toString()
            )
            return [(row.doc_id, row.position) for row in ordered_df.collect()]

    assert run_mix(1) == run_mix(13)


def test_mix_handles_edge_case_rows(spark):
    rows = [
        *(
            (1, "a", None),
            (2, "a", ""),
            (3, "empty", " \t"),
            (None, None, "no id here"),
        ),
        *[(4, "a", "one\x0btwo three")] * 2,
        (5, "a", "word " * 300_000),
    ]
    docs = make_df_with_conflicting_columns(
        spark, "doc_id bigint, source string, text string", rows
    )
    plan = plan_mix(
        docs, word_count("text"), schedules_round_robin([1]), budget=5, max_epochs=2
    )
    assert rows_of(
        plan.select("doc_id", "size", "target", F.size("positions"), "slice")
    ) == [
        (None, 2, 4, 2, "extra"),
        (1, 0, 600_012, 0, "extra"),
        (2, 0, 600_012, 0, "extra"),
        (3, 0, 0, 0, "extra"),
        *[(4, 3, 600_012, 2, "extra")] * 2,
        (5, 300_000, 600_012, 2, "extra"),
    ]
