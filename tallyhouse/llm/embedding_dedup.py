"""Near-duplicate detection for embeddings using p-stable LSH and exact cosine verification.

Each hash table projects a unit vector onto several Gaussian directions and quantises the
projections (Datar, Immorlica, Indyk and Mirrokni, 2004). Similar vectors often collide, while
distant ones rarely do. Embeddings are joined only to buckets with multiple vectors, and oversized
buckets are split into tiles to spread the comparisons across tasks. Similar vectors collide in
most hash tables, so tiles with identical members are deduplicated before comparison.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import links
from tallyhouse.llm.arrays import chained, list_array, to_matrix
from tallyhouse.llm.frames import materialise, row_key, unit_hash
from tallyhouse.llm.tasks import make_arrow_udf, map_groups
from tallyhouse.llm.vectors import is_finite, normalize_rows

# Quantisation bin width, as a multiple of the maximum distance between linked vectors.
_WIDTH_RATIO = 5.0
# Nodes sampled per full block when estimating how many blocks a bucket needs.
_SAMPLES_PER_BLOCK = 64

_BUCKET_KEYS = ["label", "table", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]


@dataclass(frozen=True)
class PStableLSH:
    """LSH with enough hash tables to find a pair at ``threshold`` with probability ``recall``.

    Recall is higher for more similar pairs. More ``projections`` per table reduce false positives
    but require more tables; each cuts false positives about fourfold at a threshold of 0.98.
    """

    threshold: float = 0.98
    recall: float = 0.999
    projections: int = 12
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @property
    def tables(self) -> int:
        """The number of hash tables, derived from the per-projection collision probability."""
        ratio = _WIDTH_RATIO
        boundary_prob = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
        collision_prob = math.erf(ratio / math.sqrt(2)) - boundary_prob
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(collision_prob**self.projections))
        )

    def buckets(self, vectors: pa.ListArray) -> pa.ListArray:
        """Return each vector's bucket in every hash table."""
        bin_width = _WIDTH_RATIO * math.sqrt(2 - 2 * self.threshold)
        dims = vectors.value_lengths().to_numpy()
        buckets = np.empty((len(vectors), self.tables), np.uint64)
        for dim in np.unique(dims).tolist():
            row_indices = np.flatnonzero(dims == dim)
            unit_vectors = normalize_rows(vectors.take(row_indices))
            rng = np.random.default_rng([self.seed, dim])
            hashes = np.full((len(row_indices), self.tables), dim, np.uint64)
            for _ in range(self.projections):
                projected = unit_vectors @ rng.standard_normal((dim, self.tables))
                bins = np.floor(projected / bin_width + rng.random(self.tables))
                hashes = chained(hashes, bins.astype(np.int64).view(np.uint64))
            buckets[row_indices] = hashes
        return list_array(
            buckets.view(np.int64).ravel(), np.arange(len(vectors) + 1) * self.tables
        )


def cluster_by_embedding(
    embeddings: DataFrame, lsh: PStableLSH | None = None, tile_size: int = 1000
) -> DataFrame:
    """Cluster ``vec_id, embedding, label`` rows by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Two rows are
    linked if they have the same label, share a bucket, and their double-precision cosine similarity
    is at least the threshold. ``component_id`` is the minimum id in the row's connected component,
    and ``kept`` flags the rows with that id.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions never link. Duplicate rows are preserved
    and link like any other copies. Rows with a null id are matched but never supply a component id.
    ``tile_size`` is the approximate number of vectors per block and does not affect the result.

    Empty input returns no rows. Other columns are ignored regardless of their names.
    """
    lsh = lsh or PStableLSH()
    vector, label = F.col("embedding"), F.col("label")
    is_valid = (
        label.isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    keyed_df = embeddings.select(
        row_key("vec_id", vector, label).alias("key"),
        F.when(is_valid, links.content_digest("label", "embedding")).alias("digest"),
        "label",
        "embedding",
    )
    buckets = make_arrow_udf(lsh.buckets, "array<bigint>")(vector)
    nodes = materialise(
        links.collapse_duplicates(keyed_df, ["label", "embedding"]).withColumn(
            "buckets", buckets
        )
    )

    tiles = _build_tiles(nodes, tile_size).join(
        nodes.drop("digest", "first_key", "label"), "node"
    )
    tiles = tiles.withColumn("length", F.size(vector))
    compare = partial(_compare_tile, lsh.threshold)
    summaries = map_groups(
        tiles, [*_TILE_KEYS, "length"], compare, links.SUMMARY_SCHEMA
    )

    nodes = nodes.withColumn("inner_links", F.col("copies") - 1)
    return links.label_rows(keyed_df.select("key", "digest"), nodes, summaries).select(
        F.col("key.id").alias("vec_id"),
        "n_links",
        F.col("leader.id").alias("component_id"),
        F.col("key.id").eqNullSafe(F.col("leader.id")).alias("kept"),
    )


def _build_tiles(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket into blocks and build a tile for each block pair with ``low <= high``.

    Skip tiles that have a single node or the same members as a tile from an earlier hash table.
    """
    assignments = (
        _explode_buckets(nodes)
        .join(_find_oversized_buckets(nodes, tile_size), _BUCKET_KEYS, "left")
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    multi_node_tiles = (
        assignments.withColumn(
            "nodes", F.count("*").over(Window.partitionBy(*_TILE_KEYS))
        )
        .filter(F.col("nodes") > 1)
        .groupBy(*_TILE_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("node", "block"))).alias("members"))
    )
    return (
        multi_node_tiles.groupBy("label", "low", "high", "members")
        .agg(F.min("table").alias("table"), F.min_by("bucket", "table").alias("bucket"))
        .select(*_TILE_KEYS, F.inline("members"))
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.select(
        "node", "label", F.posexplode("buckets").alias("table", "bucket")
    )


def _find_oversized_buckets(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Return the buckets that need to be split into multiple ``blocks``.

    Like range partition boundaries, the block count is estimated from a sample and only affects
    how work is distributed.
    """
    sample_fraction = min(_SAMPLES_PER_BLOCK / tile_size, 1.0)
    n_blocks = F.ceil(F.count("*") / (sample_fraction * tile_size)).alias("blocks")
    block_counts = (
        _explode_buckets(nodes.filter(unit_hash("digest") < sample_fraction))
        .groupBy(*_BUCKET_KEYS)
        .agg(n_blocks)
    )
    return materialise(block_counts.filter(F.col("blocks") > 1))


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    table_index, low, high = (
        tile[name][0].as_py() for name in ("table", "low", "high")
    )
    blocks = tile["block"].to_numpy()
    unit_vectors = normalize_rows(tile["embedding"])
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
    src, dst = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    src, dst = left[src], right[dst]
    # To avoid double counting, keep a pair only in the first hash table where it collides.
    for earlier_buckets in to_matrix(tile["buckets"]).T[:table_index]:
        if len(src):
            is_new = earlier_buckets[src] != earlier_buckets[dst]
            src, dst = src[is_new], dst[is_new]
    return links.summarise_links(tile, src, dst)
