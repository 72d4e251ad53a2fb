import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tallyhouse.llm.links import connected_components
from tallyhouse.llm.shingles import shared_shingles, shingle_set
from tests.helpers import make_df, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    sort_rows,
    compute_component_ids,
    make_document_rows,
    generate_text,
    make_df_with_conflicting_columns,
    words,
)


def brute_force_jaccard_join(
    rows: list[tuple], percent: int = 80, width: int = 5
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
        shingle_sets.append(
            {b" ".join(tokens[start : start + width]) for start in starts}
        )

    def meets_threshold(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    neighbours = [
        [j for j, b in enumerate(shingle_sets) if b is not a and meets_threshold(a, b)]
        for a in shingle_sets
    ]
    ids = [doc_id for doc_id, _ in rows]
    component_ids = compute_component_ids(ids, neighbours)
    return sort_rows(
        zip(
            ids,
            map(len, shingle_sets),
            component_ids,
            map(len, neighbours),
            strict=True,
        )
    )


def apply_random_edits(rng: random.Random, tokens: list[str], n_edits: int) -> str:
    edited = list(tokens)
    for index, word in zip(
        rng.sample(range(len(tokens)), n_edits), words(rng, n_edits), strict=True
    ):
        edited[index] = word
    return " ".join(edited)


def test_clusters_borderline_pairs_chains_and_edge_case_rows(spark):
    rng = random.Random(1)
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 104)
    chain = words(rng, 400)
    long_doc = words(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            " ".join(tokens)
            for tokens in (
                at_threshold,
                at_threshold[:84],
                below_threshold,
                below_threshold[:83],
            )
        ),
        *(
            " ".join(chain[start : start + 100])
            for start in rng.sample(range(0, 300, 10), 30)
        ),
        *(apply_random_edits(rng, long_doc, n_edits) for n_edits in (0, 100, 3000)),
        *("Few WORDS", "few\twords\n", "few words here", "ÉTÉ", "été", "a b", "a b"),
        *("la " * 50, "la " * 6, generate_text(rng, 20)),
    ]
    rows = [*make_document_rows(texts), (None, "few words")]
    assert rows_of(
        cluster_by_jaccard(make_df_with_conflicting_columns(spark, TEXT_SCHEMA, rows))
    ) == brute_force_jaccard_join(rows)


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (50, 1)])
def test_splits_large_clusters_into_groups_without_losing_links(
    spark, as_on_a_cluster, percent, width
):
    rng = random.Random(2)
    base = words(rng, 120)
    footer = generate_text(rng, 45)
    texts = [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(300)]
    texts += [f"{generate_text(rng, rng.randint(1, 12))} {footer}" for _ in range(150)]
    texts += [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 7)))
        for _ in range(150)
    ]
    rng.shuffle(texts)
    rows = make_document_rows(texts)
    docs = make_df(spark, TEXT_SCHEMA, rows)
    expected = brute_force_jaccard_join(rows, percent, width)
    assert (
        rows_of(cluster_by_jaccard(docs, percent / 100, width, group_size=16))
        == expected
    )
    deduplicated_df = drop_near_duplicates(
        make_df(spark, TEXT_SCHEMA, rows[: len(texts)]), percent / 100, width, 16
    )
    representative_ids = {
        row[2] for row in brute_force_jaccard_join(rows[: len(texts)], percent, width)
    }
    assert rows_of(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in sorted(representative_ids)
    ]


@pytest.mark.parametrize(
    "max_fan_out", [100, 7, 4], ids=["one hop", "two hops", "three hops"]
)
def test_shared_shingles_are_sorted_rarest_first_regardless_of_fan_out(
    spark, max_fan_out
):
    rng = random.Random(5)
    vocabulary = words(rng, 8000)
    rows = make_document_rows(
        [None, *(" ".join(rng.choices(vocabulary, k=20)) for _ in range(200))]
    )
    shingle_sets = [
        shingle_set((text or "").encode(), 1).view("int64").tolist() for _, text in rows
    ]
    counts = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    shared = [
        sorted((s for s in shingles if counts[s] > 1), key=counts.get)
        for shingles in shingle_sets
    ]
    result = shared_shingles(make_df(spark, TEXT_SCHEMA, rows), 1, 0, 1200, max_fan_out)
    assert rows_of(result, "size", "shared") == sort_rows(
        zip(map(len, shingle_sets), shared, strict=True)
    )


def test_keeps_one_row_per_duplicate_cluster(spark):
    rng = random.Random(3)
    base = words(rng, 200)
    original = apply_random_edits(rng, base, 0)
    near_duplicate = apply_random_edits(rng, base, 1)
    unrelated = generate_text(rng, 50)
    rows = [
        (5, near_duplicate),
        (2, original),
        (2, original),
        (None, original),
        (2, unrelated),
        (8, None),
        (9, ""),
    ]
    docs = make_df_with_conflicting_columns(spark, TEXT_SCHEMA, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == sort_rows(
        [(2, original), (2, unrelated), (8, None), (9, "")]
    )


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((300, leaf) for leaf in range(200, 250)),
    ]
    component_by_node = dict(
        rows_of(connected_components(make_df(spark, "a bigint, b bigint", edges)))
    )
    assert component_by_node == dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(200, 250), 300], 200
    )


def test_jaccard_join_query_matches_brute_force(spark, given_dir):
    docs = pq.read_table(given_dir / "documents.parquet").to_pydict()
    expected = brute_force_jaccard_join(
        list(zip(docs["doc_id"], docs["text"], strict=True))
    )
    assert rows_of(queries.jaccard_join(spark, str(given_dir))) == expected
