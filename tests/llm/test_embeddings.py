import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.embedding_dedup import PStableLSH, cluster_by_embedding
from tallyhouse.llm.metric_tree import MetricTree
from tallyhouse.llm.top_k import quantise, top_inner_products
from tests.helpers import make_df, rows_of
from tests.llm.corpus import compute_component_ids, make_df_with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def make_vector_with_similarity(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("page_size", [2, 16, 128])
def test_metric_tree_is_exact_and_prunes_search_on_clustered_data(page_size):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(50, 8)) * 20, 100, axis=0) + rng.normal(
        size=(5000, 8)
    )
    tree = MetricTree(points, page_size)
    queries = points[::100] + 0.5
    hit_counts = np.zeros((len(queries), len(points)), int)
    for query_indices, point_indices, is_candidate in tree.nearest(queries, 5):
        hit_counts[np.ix_(query_indices, point_indices)] += is_candidate
    for query, query_hits in zip(queries, hit_counts, strict=True):
        nearest = np.argsort(np.linalg.norm(points - query, axis=1))
        assert query_hits[nearest[:5]].all() and query_hits.max() == 1
    assert hit_counts.sum() <= 20 * len(queries)
    assert tree.measured < 50 * len(points) / 5


def test_top_k_handles_ties_and_duplicates_across_shards(spark, as_on_a_cluster):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (900, 4)) * rng.integers(0, 4, (900, 1))
    vectors[rng.choice(900, 400, replace=False)] = [9, 9, -9, 9]
    df = make_df(
        spark, "vec_id bigint, embedding array<int>", list(enumerate(vectors.tolist()))
    )
    expected = []
    for query_id in range(0, 900, 30):
        scores = (vectors @ vectors[query_id]).tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:5]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    result = top_inner_products(df.filter("vec_id % 30 = 0"), df, 5, 400, block_size=8)
    assert rows_of(result) == expected


def test_top_k_returns_lowest_ids_when_all_scores_tie(spark):
    vectors = np.random.default_rng(5).integers(-99, 99, (1000, 4))
    vectors[:400] = 0
    df = make_df(
        spark, "vec_id bigint, embedding array<int>", list(enumerate(vectors.tolist()))
    )
    expected = [
        (query_id, rank, vec_id, 0)
        for query_id in range(400)
        for rank, vec_id in enumerate(
            [vec_id for vec_id in range(3) if vec_id != query_id][:2], 1
        )
    ]
    assert rows_of(top_inner_products(df.filter("vec_id < 400"), df, 2)) == expected


def test_top_k_handles_edge_case_rows(spark):
    vectors = [
        [1.0, -0.26],
        [0.5, 0.0],
        [0.0, 0.0],
        [1.0],
        [],
        [1e30, 0.0],
        [1e12, 0.0],
        *INVALID_EMBEDDINGS,
    ]
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
    df = make_df_with_conflicting_columns(
        spark, EMBEDDING_SCHEMA, [*rows, *rows[:2], (None, [9.0, 9.0], 1)]
    )
    df = df.withColumn("embedding", quantise(F.col("embedding"), 4))
    assert rows_of(top_inner_products(df, df, 5)) == [
        *((0, 1, 1, 8), (0, 2, 2, 0)),
        *((1, 1, 0, 8), (1, 2, 2, 0)),
        *((2, 1, 0, 0), (2, 2, 1, 0)),
    ]


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(3)
    rows = []
    for pair in range(600):
        vector = rng.normal(size=32)
        other = make_vector_with_similarity(
            rng, vector, 0.98 + (1e-9 if pair < 400 else -1e-9)
        )
        rows += [(2 * pair, vector.tolist(), 0), (2 * pair + 1, other.tolist(), 0)]
    link_counts = [
        row[1]
        for row in rows_of(cluster_by_embedding(make_df(spark, EMBEDDING_SCHEMA, rows)))
    ]
    assert np.mean(link_counts[:800]) >= 0.99
    assert max(link_counts) == 1 and not any(link_counts[800:])


def test_tiles_skewed_bucket_and_counts_each_link_once(spark, as_on_a_cluster):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16)
    vectors = [
        make_vector_with_similarity(rng, centre, rng.uniform(0.97, 1))
        for _ in range(150)
    ]
    vectors = np.array([*vectors, *[centre] * 100, *rng.normal(size=(200, 16))])
    labels = rng.integers(0, 2, len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    ids = rng.permutation(len(vectors)).tolist()
    component_ids = compute_component_ids(
        ids, [np.flatnonzero(row).tolist() for row in adjacency]
    )
    expected = [
        (i, n, c, i == c)
        for i, n, c in zip(ids, adjacency.sum(1), component_ids, strict=True)
    ]

    df = make_df(
        spark,
        EMBEDDING_SCHEMA,
        list(zip(ids, vectors.tolist(), labels.tolist(), strict=True)),
    )
    result = cluster_by_embedding(df, PStableLSH(recall=1 - 1e-7), tile_size=10)
    assert rows_of(result) == sorted(expected)


def test_vectors_colliding_in_most_hash_tables_are_linked_once(spark):
    rng = np.random.default_rng(6)
    rows, expected = [], []
    for size in (700, 30, 3, 2, 1):
        centre, first_id = rng.normal(size=16), len(rows)
        rows += [
            (
                first_id + n,
                make_vector_with_similarity(rng, centre, 1 - 1e-6).tolist(),
                0,
            )
            for n in range(size)
        ]
        expected += [(first_id + n, size - 1, first_id, n == 0) for n in range(size)]
    assert (
        rows_of(
            cluster_by_embedding(make_df(spark, EMBEDDING_SCHEMA, rows), tile_size=200)
        )
        == expected
    )


def test_finds_near_duplicates_among_edge_case_rows(spark):
    singletons = [(v, 1) for v in [*INVALID_EMBEDDINGS, [], [0.0, 0.0]] * 2] + [
        ([1.0, 1.0], None)
    ] * 2
    singletons += [([1.0, 1.0], 2), ([1.0, 1.0, 0.0], 1)]
    rows = [(10 + i, vector, label) for i, (vector, label) in enumerate(singletons)]
    rows += [(2, [1.0, 1.0], 1)] * 2 + [
        (1, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    assert rows_of(
        cluster_by_embedding(
            make_df_with_conflicting_columns(spark, EMBEDDING_SCHEMA, rows)
        )
    ) == [
        *((None, 3, 1, False), (1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False)),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(singletons))),
    ]
