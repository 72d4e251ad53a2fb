"""Exact maximum inner product search (MIPS) over integer vectors, using a forest of M-trees.

Vectors are partitioned into shards and queries into blocks. Each task builds the tree for one shard
and searches it with one block; the per-shard results are then ranked per query. Inner product is
not a metric, so each vector is augmented with a component that gives all vectors the same norm.
The nearest neighbours are then those with the highest inner product (Bachrach et al., 2014).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_matrix
from tallyhouse.llm.frames import materialise
from tallyhouse.llm.metric_tree import MetricTree
from tallyhouse.llm.tasks import map_cogroups
from tallyhouse.llm.vectors import is_finite

# Inner products cannot overflow while squared norms stay below this limit, just under 2**63.
_MAX_SQUARED_NORM = 9.2e18
# Prune to the top k after buffering this many new matches, to bound memory when many vectors tie.
_MAX_BUFFERED_MATCHES = 2**18

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x). Null if any is null, non-finite or over 64 bits."""
    is_valid = is_finite(vector) & F.forall(
        vector, lambda x: F.abs(x) < 2.0**62 / scale
    )
    return F.when(
        is_valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = 8192,
    block_size: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs need a ``vec_id`` and an integer ``embedding``. Each query is compared with all
    vectors that have the same dimension and a different id; if there are fewer than ``k``, all are
    returned. Ties are broken by ascending id. A row is dropped if its id, vector or any component
    is null, or if its squared norm would overflow. Rows are deduplicated, and distinct queries that
    share an id are ranked together. ``shard_size`` and ``block_size`` bound the task size and do
    not affect the result.

    Empty input returns no rows. Other columns are ignored regardless of their names.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    n_blocks = max(math.ceil(queries.count() / block_size), 1)
    n_shards = max(math.ceil(vectors.count() / shard_size), 1)
    matches = map_cogroups(
        queries.withColumns(
            {
                "block": _hash_partition_id(n_blocks),
                "shard": _explode_partition_ids(n_shards),
            }
        ),
        vectors.withColumns(
            {
                "block": _explode_partition_ids(n_blocks),
                "shard": _hash_partition_id(n_shards),
            }
        ),
        ["block", "shard", "length"],
        lambda block, shard: _search_shard(block, shard, k),
        _MATCHES_SCHEMA,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<bigint>")
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.select(F.col("vec_id").cast("bigint"), vector)
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    ).distinct()
    return materialise(valid_df.withColumn("length", F.size("embedding")))


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.hash("vec_id", "embedding"), F.lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    top_k = np.empty((3, 0), np.int64)
    buffer = []
    n_buffered = 0
    for matches in _score_candidates(block, shard, k):
        buffer.append(matches)
        n_buffered += matches.shape[1]
        if n_buffered >= _MAX_BUFFERED_MATCHES:
            top_k = _select_top_k(np.hstack([top_k, *buffer]), k)
            buffer = []
            n_buffered = 0
    result = _select_top_k(np.hstack([top_k, *buffer]), k)
    return pa.table(list(result), ["query_id", "vec_id", "score"])


def _score_candidates(block: pa.Table, shard: pa.Table, k: int) -> Iterator[np.ndarray]:
    """Yield candidates per tree leaf as 3 x n arrays of query id, vector id and exact score."""
    if not (block.num_rows and shard.num_rows):
        return
    query_ids = block["vec_id"].to_numpy()
    queries = to_matrix(block["embedding"])
    vec_ids = shard["vec_id"].to_numpy()
    vectors = to_matrix(shard["embedding"])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    tree = MetricTree(
        np.column_stack((vectors, np.sqrt(squared_norms.max() - squared_norms)))
    )

    def has_different_id(query_idx: np.ndarray, vec_idx: np.ndarray) -> np.ndarray:
        return query_ids[query_idx, None] != vec_ids[vec_idx]

    augmented = np.column_stack((queries, np.zeros(len(queries))))
    for query_idx, vec_idx, mask in tree.nearest(
        augmented, min(k, len(vec_ids)), has_different_id
    ):
        query_pos, vec_pos = mask.nonzero()
        scores = (queries[query_idx] @ vectors[vec_idx].T)[query_pos, vec_pos]
        yield np.array(
            (query_ids[query_idx[query_pos]], vec_ids[vec_idx[vec_pos]], scores)
        )


def _select_top_k(matches: np.ndarray, k: int) -> np.ndarray:
    query_ids, vec_ids, scores = matches
    matches = matches[:, np.lexsort((vec_ids, -scores, query_ids))]
    ranks = np.arange(len(vec_ids)) - np.searchsorted(matches[0], matches[0])
    return matches[:, ranks < k]
