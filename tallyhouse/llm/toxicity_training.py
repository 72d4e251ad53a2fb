"""Train a toxicity model's lexicon, allowlist and calibration from labelled documents."""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.characters import code_points
from tallyhouse.llm.frames import materialise, unit_hash
from tallyhouse.llm.fuzzy_lexicon import FuzzyLexicon
from tallyhouse.llm.tasks import decoded, map_batches, chunk_slices, make_text_udf, utf8
from tallyhouse.llm.toxicity import ToxicityModel, logistic, word_bounds
from tallyhouse.operators.columns import with_computed_once
from tallyhouse.scratch import interim_tables

# A term must be this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 20
# Word forms too rare to evaluate individually are pooled by prefixes of these lengths.
_STEM_LENGTHS = range(4, 9)
_MIN_VOTES = 3
# One text may contain many words with the same stem, so cap the pooled votes per additional text.
_STEM_VOTES_PER_TEXT = 4

_VOTES_SCHEMA = "word string, context bigint, text bigint, clean bigint"


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Mapping[str, float] | None = None,
    examples_per_class: int = 20_000,
    max_terms: int = 5000,
    max_harmless: int = 200_000,
) -> ToxicityModel:
    """Train on documents (``doc_id, text``) and labels (``doc_id, toxic``) of 0 or 1.

    The model is fitted on at most ``examples_per_class`` ids per label, sampled by hash. It has
    the ``known_terms``, at most ``max_terms`` learned terms, and an allowlist of the
    ``max_harmless`` most frequent false-positive matches. Nulls and other labels are ignored, texts
    are deduplicated, and conflicting labels resolve to 1. If either class has no examples, nothing
    is learned and the model flags only the known terms.
    """
    with interim_tables(docs.sparkSession):
        untrained = ToxicityModel(dict(known_terms or {}))
        return _fit_model(
            untrained, docs, labels, examples_per_class, max_terms, max_harmless
        )


def _fit_model(
    model: ToxicityModel,
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int,
    max_terms: int,
    max_harmless: int,
) -> ToxicityModel:
    labels = labels.filter(
        F.col("toxic").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    labels = materialise(
        labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    class_sizes = dict(labels.groupBy("toxic").count().collect())
    if len(class_sizes) < 2:
        return model

    sampled_labels = F.broadcast(
        _sample_per_class(labels, class_sizes, examples_per_class)
    )
    examples = docs.select("doc_id", utf8("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = materialise(examples.groupBy("text").agg(F.max("toxic").alias("toxic")))
    word_votes = materialise(
        map_batches(examples, _emit_word_votes, _VOTES_SCHEMA)
        .groupBy("word")
        .agg(
            F.count_distinct("context").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.min("text").alias("text"),
        )
    )
    model = replace(
        model, terms=_select_toxic_terms(word_votes, max_terms) | model.terms
    )
    model = _learn_harmless_near_misses(model, word_votes, max_harmless)
    return replace(model, coefficients=_fit_coefficients(model, examples, class_sizes))


def _sample_per_class(
    labels: DataFrame, class_sizes: Mapping[int, int], limit: int
) -> DataFrame:
    sample_key = unit_hash("doc_id")
    clean, toxic = (
        labels.filter(
            (F.col("toxic") == label) & (sample_key < 1.2 * limit / class_sizes[label])
        )
        .orderBy(sample_key)
        .limit(limit)
        for label in (0, 1)
    )
    return clean.union(toxic)


def _emit_word_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one vote per text for each of its distinct words.

    Toxic votes carry a hash of the word's context, so that near-duplicate texts count only once.
    """
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            clean, toxic = Counter(), {}
            texts = decoded(batch["text"][row_slice])
            labels = batch["toxic"][row_slice].to_pylist()
            for text, is_toxic in zip(map(str.lower, texts), labels, strict=True):
                starts, ends = word_bounds(code_points(text))
                words = [
                    text[a:b]
                    for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
                ]
                if is_toxic:
                    fingerprint = zlib.crc32(text.encode())
                    for word, pos in {
                        word: pos for pos, word in enumerate(words)
                    }.items():
                        context = " ".join(words[max(pos - 1, 0) : pos + 2])
                        vote_key = word, zlib.crc32(context.encode())
                        toxic[vote_key] = min(
                            fingerprint, toxic.get(vote_key, fingerprint)
                        )
                else:
                    clean.update(set(words))
            yield pa.record_batch(
                {
                    "word": pa.array(
                        [*clean, *(word for word, _ in toxic)], pa.string()
                    ),
                    "context": pa.array(
                        [None] * len(clean) + [c for _, c in toxic], pa.int64()
                    ),
                    "text": pa.array(
                        [None] * len(clean) + [*toxic.values()], pa.int64()
                    ),
                    "clean": pa.array([*clean.values()] + [0] * len(toxic), pa.int64()),
                }
            )


def _select_toxic_terms(words: DataFrame, limit: int) -> dict[str, float]:
    """Select words that predict toxicity. Words absent from clean texts may qualify by stem."""
    toxic, clean = F.col("toxic"), F.col("clean")
    n_toxic, n_clean = words.agg(F.sum(toxic), F.sum(clean)).first()
    if not n_toxic or not n_clean:
        return {}
    stems = (
        F.when(F.length("word") > n, F.concat(F.left("word", F.lit(n)), F.lit("-")))
        for n in _STEM_LENGTHS
    )
    words = words.withColumn(
        "form", F.explode(F.array_compact(F.array("word", *stems)))
    )
    pooled_votes = F.least(
        F.sum(toxic), 1 + _STEM_VOTES_PER_TEXT * (F.count_distinct("text") - 1)
    )
    votes = F.greatest(F.max(toxic), pooled_votes)
    forms = words.groupBy("form").agg(votes.alias("toxic"), F.sum(clean).alias("clean"))
    terms = (
        words.filter((F.col("form") == F.col("word")) | (clean == 0))
        .join(
            _filter_toxic_forms(materialise(forms), n_toxic / (n_toxic + n_clean)),
            "form",
        )
        .groupBy("word", "toxic")
        .agg(F.max("weight").alias("weight"))
    )
    top_terms = terms.orderBy(F.desc("toxic"), F.desc("weight"), "word").limit(limit)
    return {row["word"]: row["weight"] for row in top_terms.collect()}


def _filter_toxic_forms(forms: DataFrame, toxic_rate: float) -> DataFrame:
    """Return the forms significantly associated with toxic texts, each with a ``weight``."""
    toxic = F.col("toxic")
    clean = F.col("clean")
    votes = F.col("votes")
    forms = forms.withColumn("votes", toxic + clean)
    vote_histogram = forms.groupBy("votes").agg(F.count("*").alias("peers"))
    log_likelihood_ratio = sum(
        F.when(observed > 0, observed * F.log(observed / votes / base_rate)).otherwise(
            0.0
        )
        for observed, base_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    # Chernoff bound on the expected number of equally frequent forms this skewed by chance.
    expected_false_positives = F.col("peers") * F.exp(-log_likelihood_ratio)
    has_lift = toxic / toxic_rate >= _MIN_LIFT * clean / (1 - toxic_rate)
    return (
        forms.filter(has_lift & (toxic >= _MIN_VOTES))
        .join(vote_histogram, "votes")
        .filter(expected_false_positives < 0.5)
        .select(
            "form", (toxic / votes * (1 - expected_false_positives)).alias("weight")
        )
    )


def _learn_harmless_near_misses(
    model: ToxicityModel, words: DataFrame, max_harmless: int
) -> ToxicityModel:
    """Learn which fuzzy matches are false positives.

    Matches found in several clean texts are allowlisted. Those found in only one clean text
    estimate the rate of unseen false positives, and down-weight all fuzzy matches of their term.
    """
    terms = list(model.terms)
    term_col = make_text_udf(
        partial(_match_misspelt_terms, FuzzyLexicon(terms)), "int"
    )("word")
    matches = materialise(
        with_computed_once(words, "term", term_col).dropna(subset=["term"])
    )
    is_harmless = F.col("clean") > F.greatest("toxic", F.lit(1))
    top_harmless = (
        matches.filter(is_harmless).orderBy(F.desc("clean"), "word").take(max_harmless)
    )
    votes = (
        matches.filter(~is_harmless).groupBy("term").agg(F.sum("toxic"), F.sum("clean"))
    )
    factors = {
        terms[term_id]: (1 + max(toxic - clean, 0)) / (1 + toxic + clean)
        for term_id, toxic, clean in votes.collect()
    }
    harmless = frozenset(row["word"] for row in top_harmless)
    return replace(model, harmless=harmless, near_miss_factors=factors)


def _match_misspelt_terms(lexicon: FuzzyLexicon, words: list[str]) -> pa.Array:
    """Return the id of the term each word fuzzy-matches, or null for an exact match or no match."""
    offsets = lengths_to_offsets([*map(len, words)])
    term_ids, edits = lexicon.match(
        code_points("".join(words)), offsets[:-1], offsets[1:]
    )
    return pa.array(term_ids, pa.int32(), mask=edits == 0)


def _fit_coefficients(
    model: ToxicityModel, examples: DataFrame, class_sizes: Mapping[int, int]
) -> tuple[float, float, float]:
    """Fit logistic regression on exact and fuzzy evidence, with current coefficients as prior."""
    scored = examples.select("toxic", model.assess("text").alias("found"))
    bins = scored.groupBy(
        "toxic", F.round("found.exact", 2), F.round("found.misspelt", 2)
    )
    bins = np.array(sorted(bins.count().collect()), float).reshape(-1, 4)
    labels = bins[:, 0].astype(int)
    counts = bins[:, 3]
    features = np.column_stack((np.ones(len(bins)), bins[:, 1:3]))
    # The classes were sampled at different rates, so reweight them to their original proportions.
    base_rates = np.array([class_sizes[0], class_sizes[1]]) / sum(class_sizes.values())
    weights = (
        counts
        * counts.sum()
        * base_rates[labels]
        / np.bincount(labels, counts, 2)[labels]
    )
    # Tie the fuzzy coefficient to the exact one so their ratio holds if there are no fuzzy matches.
    intercept, exact_coef, fuzzy_coef = model.coefficients
    tying_matrix = np.array([[1, 0, 0], [0, 1, 0], [0, fuzzy_coef / exact_coef, 1]])
    features, prior = features @ tying_matrix, np.array([intercept, exact_coef, 0])

    def loss(coefficients: np.ndarray) -> float:
        margins = (features @ coefficients) * (2 * labels - 1)
        return (
            weights @ np.logaddexp(0, -margins)
            + np.sum((coefficients - prior) ** 2) / 2
        )

    fitted, step = prior, np.ones(3)
    while np.abs(step).max() > 1e-8:
        predicted = logistic(features @ fitted)
        gradient = features.T @ (weights * (predicted - labels)) + fitted - prior
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        while loss(fitted - step) > loss(fitted):
            step /= 2
        fitted = fitted - step
    return tuple((tying_matrix @ fitted).tolist())
