import hashlib
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import BytePairTokenizer, MergeTable
from tallyhouse.llm.pre_tokens import PreTokenizer, from_symbols, tokenizer_file
from tallyhouse.llm.recipe import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from tallyhouse.llm.token_counts import count_tokens
from tests.helpers import make_df, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    sort_rows,
    make_document_rows,
    generate_text,
    make_df_with_conflicting_columns,
)

LONG_TEXTS = [
    "ab" * 40_000,
    "-" * 129 + " " * 300 + "é" * 64,
    generate_text(random.Random(1), 400) * 1000,
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def get_reference_token_ids(name: str, texts) -> list[list[int]]:
    encodings = load_reference_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, ENCODING_TOKENIZER])
def test_pre_tokenizer_matches_reference_across_code_points(name):
    tokenizer = load_reference_tokenizer(name)
    pre_tokenizer = PreTokenizer(tokenizer)
    for c in map(chr, range(0x2100)):
        text = f"a{c}a 1{c}1 .{c}. {c}{c} '{c} {c}"
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if name == COUNTING_TOKENIZER
            else text
        )
        expected = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        assert pre_tokenizer.split(text) == [
            from_symbols(word).decode() for word, _ in expected
        ]


def test_arbitrary_text_matches_reference_ids_and_round_trips():
    merge_table = MergeTable(tokenizer_file(ENCODING_TOKENIZER))
    tokenizer = load_reference_tokenizer(ENCODING_TOKENIZER)

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.text() | st.text("aet' \n") | st.text("ab", min_size=120), min_size=1
        )
    )
    def check_round_trip(texts):
        result = merge_table.round_trip(texts)
        assert result.field("ids").to_pylist() == [
            tokenizer.encode(text).ids for text in texts
        ]
        assert result.field("decoded").to_pylist() == texts

    check_round_trip()


@pytest.mark.parametrize(
    ("name", "max_broadcast"),
    [(COUNTING_TOKENIZER, 0), (COUNTING_TOKENIZER, 420), (ENCODING_TOKENIZER, 10**6)],
)
def test_token_counts_match_reference_regardless_of_broadcast_limit(
    spark, name, max_broadcast
):
    rows = make_document_rows(LONG_TEXTS + EDGE_CASE_TEXTS)
    docs_df = make_df_with_conflicting_columns(spark, TEXT_SCHEMA, rows)
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(
            rows, get_reference_token_ids(name, [t for _, t in rows]), strict=True
        )
    ]
    assert rows_of(
        count_tokens(docs_df, tokenizer_file(name), max_broadcast)
    ) == sort_rows(expected)


def test_edge_case_texts_round_trip(spark):
    rows = make_document_rows(LONG_TEXTS + EDGE_CASE_TEXTS)
    tokenizer = BytePairTokenizer(spark, tokenizer_file(ENCODING_TOKENIZER))
    encoded_df = make_df_with_conflicting_columns(spark, TEXT_SCHEMA, rows).withColumn(
        "ids", tokenizer.encode("text")
    )
    reference_ids = get_reference_token_ids(
        ENCODING_TOKENIZER, [text for _, text in rows]
    )
    expected = [
        (doc_id, ids, text or "")
        for (doc_id, text), ids in zip(rows, reference_ids, strict=True)
    ]
    assert rows_of(
        encoded_df.select("doc_id", "ids", tokenizer.decode("ids"))
    ) == sort_rows(expected)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_char_ids = get_reference_token_ids(ENCODING_TOKENIZER, ["語"])[0][:1]
    rows = [
        (0, None),
        (1, [64, None, -1, 10**6, 65]),
        (2, partial_char_ids),
        (3, [50256]),
    ]
    tokenizer = BytePairTokenizer(spark, tokenizer_file(ENCODING_TOKENIZER))
    decoded_df = make_df(spark, "n int, ids array<int>", rows).select(
        "n", tokenizer.decode("ids")
    )
    assert rows_of(decoded_df) == [(0, ""), (1, "ab"), (2, "�"), (3, "<|endoftext|>")]


def test_merge_table_rejects_model_with_end_of_word_suffix():
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        MergeTable(tokenizer_file(COUNTING_TOKENIZER))


def test_queries_match_reference_tokenizer(spark, given_dir):
    docs = pq.read_table(given_dir / "documents.parquet").sort_by("doc_id").to_pydict()
    counts = [
        len(ids) for ids in get_reference_token_ids(COUNTING_TOKENIZER, docs["text"])
    ]
    actual = rows_of(queries.token_counts(spark, str(given_dir)))
    assert [row[2:] for row in actual] == [(count, count > 2048) for count in counts]

    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded_docs = zip(
        get_reference_token_ids(ENCODING_TOKENIZER, docs["text"]),
        docs["text"],
        strict=True,
    )
    expected = [
        (len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for ids, text in encoded_docs
    ]
    assert [
        row[1:] for row in rows_of(queries.bpe_round_trip(spark, str(given_dir)))
    ] == expected
