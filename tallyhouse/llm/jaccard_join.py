"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Candidates are found with a token-group matrix (Li, Yu and Koudas, "LES3", 2021). Similar sets are
grouped by their minimum hash, and the matrix records which shingles occur in each group. A set's
overlap with a group's union is an upper bound on its overlap with any member, so only groups whose
bound meets the threshold are compared member by member. Shingles are stored as 64-bit hashes;
nothing else is approximate.

Counting links within a large family of near-duplicates requires a tile for every pair of its
groups. When only components are needed, the family is first connected through a hub group, and
comparisons between groups already known to be connected are skipped.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import links
from tallyhouse.llm.arrays import parent_indices
from tallyhouse.llm.frames import (
    document_key,
    materialise,
    materialised,
    pack_row,
    unpack_row,
)
from tallyhouse.llm.shingles import shared_shingles
from tallyhouse.llm.tasks import map_groups
from tallyhouse.operators.aggregates import group_mode

# When sizing groups, a set counts as one slot per this many shingles.
_SHINGLES_PER_SLOT = 1000
# Probing a few more shingles than full recall requires prunes most false positives.
_EXTRA_PROBES = 2
_MATRIX_COLUMNS = 4096


def cluster_by_jaccard(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, group_size: int = 512
) -> DataFrame:
    """Cluster ``doc_id, text`` rows by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row. Two
    rows are linked if the Jaccard similarity of their sets of ``width``-word shingles is at least
    ``threshold``. ``component_id`` is the minimum id in the row's connected component.

    A text that is null or has no words has no links, and one with fewer than ``width`` words is a
    single shingle. Long texts are not truncated. Duplicate rows are preserved and link like any
    other copies. Rows with a null id are matched but never supply a component id.
    ``group_size`` is the approximate number of sets per group and does not affect the result.

    Empty input returns no rows. Other columns are ignored regardless of their names.
    """
    return _label_components(
        docs, threshold, width, group_size, count_links=True
    ).select(
        F.col("key.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("leader.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, group_size: int = 512
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each ``cluster_by_jaccard`` component.

    If several rows share that id, only one is kept. All unlinked rows are kept, as are all
    columns regardless of their names. Empty input returns no rows.
    """
    linked_df = _label_components(
        docs, threshold, width, group_size, count_links=False
    ).filter("n_links > 0")
    leader_count = F.count_if(F.col("key") == F.col("leader")).alias("leading")
    joined_df = pack_row(docs, key=document_key()).join(
        materialise(linked_df.groupBy("key").agg(leader_count)), "key", "left"
    )
    unique_df = joined_df.filter(F.coalesce("leading", F.lit(1)) == 1)
    deduplicated_df = joined_df.filter(
        F.coalesce("leading", F.lit(1)) > 1
    ).dropDuplicates(["key"])
    return unpack_row(unique_df.union(deduplicated_df))


@materialised
def _label_components(
    docs: DataFrame, threshold: float, width: int, group_size: int, count_links: bool
) -> DataFrame:
    """Label each document with its connected component, in the format of ``label_rows``.

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    shingled_df = shared_shingles(docs, width, threshold)
    digest = F.when(F.size("shared") > 0, links.content_digest("size", "shared"))
    shingled_df = materialise(shingled_df.withColumn("digest", digest))

    # Equal-sized sets that differ only in unshared shingles have the same links to all other sets.
    nodes = materialise(links.collapse_duplicates(shingled_df, ["size", "shared"]))
    sets = _assign_groups(nodes.withColumn("family", F.array_min("shared")), group_size)
    if count_links or sets.filter("is_split").isEmpty():
        summaries = _find_links(
            sets.withColumn("cluster", F.col("group")), min_similarity
        )
    else:
        hub_links = materialise(_links_to_hubs(sets.filter("is_split"), min_similarity))
        joined_df = sets.join(
            links.connected_components(hub_links.select("node", "root")), "node", "left"
        )
        sets = _assign_groups(
            joined_df.withColumn("family", F.coalesce("root", "family")), group_size
        )
        sets = materialise(sets.withColumn("cluster", F.coalesce("root", "group")))
        summaries = hub_links.union(_find_links(sets, min_similarity))

    copies_match = _is_similar(
        F.size("shared").cast("bigint"), F.col("size"), F.col("size"), min_similarity
    )
    inner_links = F.when(copies_match, F.col("copies") - 1).otherwise(0)
    nodes = nodes.withColumn("inner_links", inner_links)
    return links.label_rows(shingled_df.drop("shared"), nodes, summaries).drop("digest")


def _is_similar[Number: (Column, np.ndarray)](
    overlap: Number, size: Number, other_size: Number, least: Fraction
) -> Number:
    return (
        overlap * least.denominator >= (size + other_size - overlap) * least.numerator
    )


def _assign_groups(sets: DataFrame, group_size: int) -> DataFrame:
    """Assign each set a ``group`` by ``family``, salting oversized families (``is_split``)."""
    n_slots = F.sum(F.ceil(F.size("shared") / _SHINGLES_PER_SLOT))
    part_counts = sets.groupBy("family").agg(
        F.ceil(n_slots / group_size).alias("parts")
    )
    sets = sets.join(
        materialise(part_counts.filter(F.col("parts") > 1)), "family", "left"
    )
    group = F.xxhash64("family", F.pmod(F.xxhash64("node"), "parts"))
    return sets.withColumns({"group": group, "is_split": F.isnotnull("parts")}).drop(
        "parts"
    )


def _build_group_unions(sets: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Build the token-group matrix: one row per ``group`` with the ``union`` of its sets."""
    aliased_aggs = (column.alias(name) for name, column in extra_aggs.items())
    return materialise(
        sets.groupBy("group", *keys).agg(
            _union_agg("shared").alias("union"), *aliased_aggs
        )
    )


def _union_agg(array_col: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(array_col)))


def _find_links(sets: DataFrame, least: Fraction) -> DataFrame:
    """Summarise all links within each group and between different ``cluster`` values.

    Uses prefix filtering: only a set's rarest shingles are probed, and the upper bound assumes
    the rest occur in every group. The prefix is long enough that a group with no hits cannot
    reach the minimum similarity, ``least``.
    """
    min_overlap = F.ceil(F.col("size") * least.numerator / least.denominator).cast(
        "int"
    )
    prefix_length = F.size("shared") - min_overlap + 1 + _EXTRA_PROBES
    sets = sets.withColumn("probes", F.slice("shared", F.lit(1), prefix_length))
    groups = _build_group_unions(
        sets,
        "cluster",
        probes=_union_agg("probes"),
        smallest=F.min("size"),
        members=F.count("*"),
    )

    max_overlap = F.size("shared") - F.size(F.array_except("probes", "hits")).cast(
        "bigint"
    )
    is_candidate = _is_similar(
        max_overlap, F.col("size"), F.greatest("smallest", max_overlap), least
    )
    queries = (
        _find_shingle_hits(groups)
        .join(sets, F.col("home") == F.col("group"))
        .filter(is_candidate)
    )
    queries = materialise(queries.select("home", "opened", "node"))

    diagonal_tiles = (
        groups.filter(F.col("members") > 1)
        .select("group", "group")
        .toDF("home", "opened")
    )
    tiles = queries.select("home", "opened").distinct().union(diagonal_tiles)
    return _compare_candidates(queries.join(sets, "node"), tiles, sets, least)


def _find_shingle_hits(groups: DataFrame) -> DataFrame:
    """Find the probes of each query group (``home``) that occur in a candidate group (``opened``).

    Probes are deduplicated per cluster, however many of its sets and groups share a shingle.
    """
    probes = groups.select("cluster", "group", F.explode("probes")).toDF(
        "asker", "home", "shingle"
    )
    matrix = groups.select(
        "cluster",
        F.col("group").alias("opened"),
        "smallest",
        F.explode("union").alias("shingle"),
    )
    return (
        matrix.join(probes.drop("home").distinct(), "shingle")
        .filter(F.col("cluster") > F.col("asker"))
        .join(probes, ["asker", "shingle"])
        .groupBy("home", "opened", "smallest")
        .agg(F.collect_list("shingle").alias("hits"))
    )


def _links_to_hubs(sets: DataFrame, least: Fraction) -> DataFrame:
    """Compare each group with a single hub group.

    Each shingle maps to the highest group id containing it. A group's hub is the mode of those
    ids over its shingles.
    """
    postings = (
        _build_group_unions(sets)
        .select("group", F.explode("union"))
        .toDF("home", "shingle")
    )
    max_groups = materialise(
        postings.groupBy("shingle").agg(F.max("home").alias("opened"))
    )
    tiles = materialise(
        group_mode(postings.join(max_groups, "shingle"), ["home"], "opened")
    )
    queries = tiles.filter("home <> opened").join(sets, F.col("home") == F.col("group"))
    return _compare_candidates(queries, tiles, sets, least)


def _compare_candidates(
    queries: DataFrame, tiles: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """Summarise links per tile, comparing query sets from ``home`` with the ``opened`` group."""
    columns = ["home", "opened", "group", "node", "copies", "size", "shared"]
    candidates = tiles.join(sets, F.col("opened") == F.col("group"))
    tile_rows = candidates.select(*columns).union(queries.select(*columns))
    return map_groups(
        tile_rows,
        ["home", "opened"],
        partial(_compare_tile, least),
        links.SUMMARY_SCHEMA,
    )


def _compare_tile(least: Fraction, tile: pa.Table) -> pa.Table:
    groups = tile["group"].to_numpy()
    sizes = tile["size"].to_numpy()
    query_group = tile["home"][0].as_py()
    candidate_group = tile["opened"][0].as_py()
    queries = np.flatnonzero(groups == query_group)
    candidates = np.flatnonzero(groups == candidate_group)
    overlaps = _intersection_sizes(tile["shared"], queries, candidates)
    is_linked = _is_similar(overlaps, sizes[queries, None], sizes[candidates], least)
    src, dst = np.nonzero(
        np.triu(is_linked, 1) if query_group == candidate_group else is_linked
    )
    return links.summarise_links(tile, queries[src], candidates[dst])


def _intersection_sizes(
    sets: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of different sets using binary matrix products."""
    rows = parent_indices(pc.list_value_length(sets).to_numpy())
    shingles = pc.list_flatten(sets).to_numpy()
    _, columns, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[columns]
    rows = rows[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[columns[is_shared]]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    width = int(np.sum(counts > 1))
    for start in range(0, width, _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, width - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
