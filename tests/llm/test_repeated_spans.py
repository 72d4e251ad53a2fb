import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.repeated_spans import remove_repeats
from tallyhouse.llm.suffix_buckets import anchored_runs, bucket_pointers
from tests.helpers import make_df, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    sort_rows,
    make_document_rows,
    generate_text,
    make_df_with_conflicting_columns,
)


def brute_force_repeated_spans(rows: list[tuple], window: int) -> list[tuple]:
    """Compute the expected (doc_id, n_bytes, removed, kept_bytes) rows by counting every window."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        result.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                kept_bytes,
            )
        )
    return sort_rows(result)


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    deduplicated_df = remove_repeats(
        make_df_with_conflicting_columns(spark, TEXT_SCHEMA, rows), window, **options
    )
    assert rows_of(
        deduplicated_df, "doc_id", "n_bytes", "removed", "kept_bytes"
    ) == brute_force_repeated_spans(rows, window)


@settings(deadline=None, max_examples=300)
@given(
    parts=st.lists(st.sampled_from([b"a", b"\0", b"abab" * 4, b"\xff"]), min_size=1),
    depth=st.integers(1, 40),
)
def test_bucket_pointers_order_suffixes_by_prefix(parts, depth):
    data = b"".join(parts)
    pointers = bucket_pointers(data, depth)
    pairs = sorted(
        {(data[i : i + depth], pointers[i]) for i in range(len(data) - depth + 1)}
    )
    assert all(
        a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:], strict=False)
    )


def test_consecutive_windows_share_an_anchor():
    data = generate_text(random.Random(2), 5000).encode()
    assert len(anchored_runs(data, 200, 67)[0]) < len(data) / 50
    assert len(anchored_runs(b"abc" * 5000, 200, 67)[0]) == 1


def test_injected_duplicates_and_edge_cases_match_brute_force(spark):
    rng = random.Random(3)
    exact_span, short_span, split_span, intra_doc_span = (
        "".join(rng.choices("abcdefgh ", k=200)) for _ in range(4)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{delimiter}{exact_span}{delimiter}" for delimiter in "12"),
        *(f"{delimiter * 9}{short_span[:199]}{delimiter * 9}" for delimiter in "34"),
        *(split_span, "5" * 150 + split_span[:100], split_span[100:] + "6" * 150),
        *("a" * 200, "b" * 201, "cd" * 50_000),
        f"{intra_doc_span}{generate_text(rng, 30_000)}{intra_doc_span}",
        generate_text(rng, 80),
    ]
    assert_matches_brute_force(spark, make_document_rows(texts), 200)


@pytest.mark.parametrize("window", [1, 24])
def test_skewed_spans_split_across_tasks_match_brute_force(
    spark, as_on_a_cluster, window
):
    rng = random.Random(4)

    def generate_noise(size: int) -> str:
        return "".join(rng.choices("xyz", k=size))

    texts = [
        f"{generate_noise(30)}a footer everywhere{generate_noise(30)}"
        for _ in range(300)
    ]
    texts += ["the same whole text, again and again"] * 100 + [
        "-" * n for n in range(20, 90)
    ]
    rows = (
        make_document_rows(texts) + [(7, "one row that is repeated, id and all")] * 50
    )
    assert_matches_brute_force(spark, rows, window, task_bytes=400)


def test_output_is_valid_utf8_and_preserves_other_columns(spark):
    # é and è share their first UTF-8 byte, so the repeated span ends mid-character.
    rows = [(1, "A-shared-éB"), (2, "C-shared-èD"), (3, None), (4, "untouched text")]
    deduplicated_df = remove_repeats(
        make_df_with_conflicting_columns(spark, TEXT_SCHEMA, rows), 8
    )
    assert rows_of(deduplicated_df, "doc_id", "text", "key") == [
        (1, "AB", "extra"),
        (2, "CD", "extra"),
        (3, None, "extra"),
        (4, "untouched text", "extra"),
    ]


def test_corpus_without_repeats_is_unchanged(spark):
    rows = [(1, generate_text(random.Random(5), 100)), (2, "")]
    assert (
        rows_of(remove_repeats(make_df(spark, TEXT_SCHEMA, rows)), "doc_id", "text")
        == rows
    )


def test_suffix_dedup_query_matches_brute_force(spark, given_dir):
    docs = pq.read_table(given_dir / "documents.parquet").to_pydict()
    rows = list(zip(docs["doc_id"], docs["text"], strict=True))
    assert rows_of(queries.suffix_dedup(spark, str(given_dir))) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_repeated_spans(rows, 200)
    ]
