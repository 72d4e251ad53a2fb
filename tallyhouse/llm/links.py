"""Connected-component labelling for similarity joins, without materialising all matching pairs.

Rows guaranteed to have the same links are first collapsed into one node. Nodes are compared in
tiles of bounded size, and each tile emits only a summary: every node's link count and the root of
its component within the tile. The summaries have the same connected components as the full graph.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import materialise

SUMMARY_SCHEMA = "node bigint, links bigint, root bigint"


def content_digest(*columns: str) -> Column:
    """Return a 128-bit hash of the column values."""
    halves = (F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low"))
    return F.struct(*halves)


def collapse_duplicates(df: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Return one ``node`` per non-null ``digest``, with its ``copies``, ``first_key`` and content.

    Node ids are non-deterministic until the result is written, so materialise it before any use.
    """
    nodes = (
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("key").alias("first_key"),
            *(F.first(name).alias(name) for name in content_cols),
        )
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def summarise_links(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return the link count and tile-local component root of each linked node.

    ``src`` and ``dst`` list each link once as row indices into ``tile``, which must have ``node``
    and ``copies`` columns.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])

    sort_order = np.argsort(nodes)
    ranks = np.argsort(sort_order)
    src = ranks[src]
    dst = ranks[dst]
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    summary = pa.table(
        {"node": nodes, "links": link_counts, "root": nodes[sort_order[roots[ranks]]]}
    )
    return summary.filter(link_counts > 0)


def label_rows(df: DataFrame, nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``leader``, the minimum key in the row's component, to each row.

    ``nodes`` holds the collapsed rows of ``df``, with ``inner_links`` counting a row's links to
    other rows of the same node.
    """
    summaries = materialise(summaries)
    outer_links = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.col("inner_links") + F.coalesce("links", F.lit(0))
    linked_nodes = materialise(
        nodes.join(outer_links, "node", "left")
        .join(connected_components(summaries.select("node", "root")), "node", "left")
        .withColumns({"n_links": n_links, "root": F.coalesce("root", "node")})
        .select("digest", "first_key", "n_links", "root")
        .filter(F.col("n_links") > 0)
    )
    leaders = materialise(
        linked_nodes.groupBy("root").agg(F.min("first_key").alias("leader"))
    )
    labels = linked_nodes.join(leaders, "root").select("digest", "n_links", "leader")
    # Replace null digests with a hash of the row key to avoid skew on the null join key.
    salted_df = df.withColumn("digest", F.coalesce("digest", content_digest("key")))
    return salted_df.join(labels, "digest", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "leader": F.coalesce("leader", "key"),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked ``node`` in a two-column edge list to its component's minimum node, ``root``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected components
    in MapReduce and beyond" (2014), until every component is a star. Tile summaries are nearly
    stars already, and neither step increases the number of edges.
    """
    node = F.col("node")
    neighbour = F.col("other")
    root = F.col("root")
    edges = edges.toDF("node", "other").filter(node != neighbour)
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        roots = materialise(
            symmetric_edges.groupBy("node").agg(
                F.min(F.least(node, neighbour)).alias("root"),
                F.max(neighbour).alias("greatest"),
            )
        )
        if roots.filter((root != node) & (root != F.col("greatest"))).isEmpty():
            return roots.select("node", "root")
        large_star = (
            symmetric_edges.filter(neighbour > node)
            .join(roots, "node")
            .select("other", "root")
        )
        large_star = materialise(large_star.distinct().toDF("node", "other"))
        roots = materialise(
            large_star.groupBy("node").agg(F.min(neighbour).alias("root"))
        )
        small_star = (
            large_star.join(roots, "node")
            .filter(neighbour != root)
            .select("other", "root")
        )
        edges = materialise(small_star.toDF("node", "other").union(roots))
