"""Connected components of a graph, using randomised contraction.

Each node merges into the node with the lowest hash among itself and its neighbours. This shrinks
any graph, including long chains, by a constant factor on average, so n nodes take about log n
iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import Measured, lookup, measure
from tallyhouse.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has a neighbour to a representative node of its ``component``.

    ``edges`` must consist of two integer columns.
    """
    return _compute_components(_distinct_links(edges), depth=0).df


def _distinct_links(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    canonical_edges = pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return stage(canonical_edges.distinct())


def _compute_components(edges: DataFrame, depth: int) -> Measured:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(endpoint, F.lit(depth)).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_endpoints).alias("candidate"),
    )
    labels = measure(
        candidates.groupBy("node").agg(F.min("candidate")["node"].alias("component"))
    )

    contracted = lookup(edges, labels.renamed("a", "new_a"), ["a"])
    contracted = lookup(contracted, labels.renamed("b", "new_b"), ["b"])
    remaining_edges = _distinct_links(contracted.select("new_a", "new_b"))
    if remaining_edges.isEmpty():
        return labels

    final_labels = _compute_components(remaining_edges, depth + 1).renamed(
        "component", "_final"
    )
    resolved = lookup(labels.df, final_labels, ["component"], "left")
    component = F.coalesce("_final", "component").alias("component")
    return Measured(resolved.select("node", component), labels.rows)
