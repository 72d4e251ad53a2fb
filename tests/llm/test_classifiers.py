"""Tests for language ID and toxicity. The languages, sentences and insults here are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.characters import code_points
from tallyhouse.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from tallyhouse.llm.language import identify_language, train_language_model
from tallyhouse.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    word_bounds,
)
from tallyhouse.llm.toxicity_training import train_toxicity_model
from tallyhouse.sources.tables import read_table
from tests.helpers import make_df, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    sort_rows,
    make_document_rows,
    make_df_with_conflicting_columns,
    words,
)

ALPHABETS = {"aa": "aeioklmn", "bb": "aeurstvw", "cc": "абвгдежз"}
TOXICITY_MODEL = ToxicityModel(
    {"nitwit": 1.0, "dunderhead": 1.0, "oaf": 1.0}, frozenset({"outwit"})
)


def generate_text_from_alphabet(rng: random.Random, alphabet: str, n_words: int) -> str:
    return " ".join(words(rng, n_words, alphabet))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_identifies_known_languages_and_rejects_unknown(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text_from_alphabet(rng, alphabet, rng.randint(3, 200)))
        for lang, alphabet in ALPHABETS.items()
        for _ in range(80)
    ]
    rows += [rows[0]] * 200 + [
        (None, "kim"),
        ("aa", None),
        ("digits", "123"),
        ("bb", ""),
    ]
    train_df = make_df_with_conflicting_columns(spark, "lang string, text string", rows)
    model = train_language_model(
        train_df, centroids_per_language=3, sample_per_language=50
    )
    assert set(model.languages) == set(ALPHABETS) and len(model.languages) > len(
        ALPHABETS
    )

    cases = [
        (generate_text_from_alphabet(rng, a, n), lang)
        for lang, a in ALPHABETS.items()
        for n in (20, 100_000)
    ]
    cases += [
        (cases[0][0].upper(), "aa"),
        cases[0],
        (generate_text_from_alphabet(rng, "αβγδεζ", 50), "und"),
    ]
    cases += [
        (generate_text_from_alphabet(rng, "abcdfghj", 50), "und"),
        (None, "und"),
        ("", "und"),
        ("1 ²?", "und"),
    ]
    docs = make_df_with_conflicting_columns(
        spark, "text string, expected string", cases
    )
    predictions = identify_language(docs, model).collect()
    assert len(predictions) == len(cases)
    for row in predictions:
        assert row.language == row.expected and 0 <= row.score <= 1
        assert (row.nearest == "und") == (not any(map(str.isalpha, row.text or "")))


def test_language_id_accuracy_on_held_out_documents(spark, given_dir):
    predictions = queries.language_id(spark, str(given_dir)).filter("held_out")
    predictions = predictions.join(
        read_table(spark, str(given_dir), "documents"), "doc_id"
    )
    metrics = F.avg(F.expr("int(lang = lang_pred)")), F.avg(F.expr("int(rejected)"))
    accuracy, rejection_rate = predictions.agg(*metrics).first()
    assert accuracy >= 0.97 and rejection_rate <= 0.05


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11), max_size=6),
    st.lists(st.text("abéz", min_size=1, max_size=12), max_size=30),
)
def test_fuzzy_lexicon_matches_nearest_term_within_allowed_edits(terms, query_words):
    query_words += [f"{term[1:]}z" for term in terms]
    codes = code_points(" ".join(query_words))
    term_indices, edits = FuzzyLexicon(terms).match(codes, *word_bounds(codes))
    for word, *actual in zip(query_words, edits, term_indices, strict=True):
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        candidates = [
            pair for pair in distances if pair[0] <= allowed_edits(terms[pair[1]])
        ]
        assert tuple(actual) == min(candidates, default=(0, -1))


@pytest.mark.parametrize(
    ("text", "is_abuse"),
    [
        ("What a NITWIT.", True),
        ("you n!twit", True),
        ("Go away, you dunderhed", True),
        ("a nitwitt and a dundrhed", True),
        ('"Fine." Go away, oaf. "Later."', True),
        ('The sign read "nitwit" in red.', False),
        ("Er schrie „du nitwit“ und ging.", False),
        ("Someone called the referee an oaf.", False),
        ("Your loaf is ready, and you outwit me.", False),
    ],
)
def test_flags_misspelled_abuse_but_not_quotations(text, is_abuse):
    scores = (
        TOXICITY_MODEL.assess_all(['He said: "a', text, 'word"'])
        .field("score")
        .to_numpy()
    )
    assert list(scores >= THRESHOLD) == [False, is_abuse, False]


def test_keeps_edge_case_rows_and_detects_abuse_at_end_of_long_text(spark):
    clean_rows = make_document_rows(EDGE_CASE_TEXTS)
    docs = make_df_with_conflicting_columns(
        spark, TEXT_SCHEMA, [*clean_rows, (99, "fine " * 1_000_000 + "oaf")]
    )
    assert rows_of(drop_toxic(docs, TOXICITY_MODEL), "doc_id", "text") == sort_rows(
        clean_rows
    )
    *other_rows, toxic_row = rows_of(
        score_toxicity(docs, TOXICITY_MODEL), "doc_id", "score", "matches"
    )
    assert toxic_row[2] == ["oaf"] and all(
        0 < score < 0.1 for _, score, _ in other_rows
    )


def test_training_learns_toxic_terms_despite_near_duplicates_and_outlier_document(
    spark,
):
    rng = random.Random(2)
    vocabulary = [*words(rng, 300), "nitwin"]
    texts = [rng.choices(vocabulary, k=40) for _ in range(400)]
    for text in texts[:60]:
        text[rng.randrange(40)] = rng.choice(["nitwit", "dunderhead"])
    near_duplicates = [
        f"a bystander in one much copied text, oh nitwit {word}"
        for word in vocabulary[:30]
    ]
    texts[0] += [f"hobby{word}" for word in vocabulary[:30]]
    docs = make_df_with_conflicting_columns(
        spark,
        TEXT_SCHEMA,
        make_document_rows([*near_duplicates, *map(" ".join, texts), None]),
    )
    labels = [(n, int(n < 90)) for n in range(431)] + [
        (None, 1),
        (100, None),
        (101, 7),
        (40, 0),
    ]
    model = train_toxicity_model(
        docs, make_df(spark, "doc_id bigint, toxic int", labels)
    )
    assert set(model.terms) == {"nitwit", "dunderhead"} and model.harmless == {"nitwin"}
    scores = model.assess_all(["you nitwot", "you nitwin", "a bystander"]).field(
        "score"
    )
    assert list(scores.to_numpy() >= THRESHOLD) == [True, False, False]


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, given_dir
):
    input_dir = str(given_dir.with_name("sf0.1"))
    predictions = queries.toxicity_scores(spark, input_dir).filter("held_out")
    predictions = predictions.join(read_table(spark, input_dir, "labels"), "doc_id")
    toxic, predicted = np.array(rows_of(predictions, "toxic", "predicted")).T
    # One in 16 documents labelled toxic is junk text with no abusive words remaining.
    assert predicted[toxic == 1].mean() >= 0.97 * 15 / 16
    assert predicted[toxic == 0].mean() <= 0.005
