"""Score text toxicity using fuzzy lexicon matching and context weighting.

Every word is run through the lexicon's automaton. A match is down-weighted if it is quoted or in
reported speech, and up-weighted if it addresses the reader. Evidence from exact and fuzzy matches
is passed through a logistic function. See ``toxicity_training`` to train a model from labels.
"""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets, struct_array
from tallyhouse.llm.characters import code_points, in_category
from tallyhouse.llm.frames import pack_row, unpack_row
from tallyhouse.llm.fuzzy_lexicon import FuzzyLexicon
from tallyhouse.llm.tasks import make_text_udf

THRESHOLD = 0.7

_NEAR_MISS_DECAY = 0.7
# Characters used to mask a letter inside a word, as in "id!ot".
_MASK_CHARS = code_points("!$*@")
# A quotation opens before a word and closes after one, without a line break in between.
_OPEN_QUOTE = re.compile(r"""(?:(?<!\w)["'](?=\w|\Z)|[“„‘«])[^"“”«»\n]*\Z""")
_CLOSE_QUOTE = re.compile(r"""[^"„«\n]*?(?:["'’“](?!\w)|[”»])""")
# Cue words for reported speech or word mentions, and for second-person address, in English,
# Spanish, French and German.
_REPORTING_WORDS = frozenset(
    "said says called wrote quoted word term slur insult "
    "dijo llamó escribió palabra insulto "
    "dit traité écrit mot insulte "
    "sagte nannte schrieb wort beleidigung".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself tú eres usted tu toi vous du dich bist".split()
)

_SCORE_TYPE = (
    "struct<score: double, exact: double, misspelt: double, matches: array<string>>"
)


@dataclass(frozen=True)
class ContextWeights:
    """Weight multipliers for a match, based on the ``window`` words on either side of it."""

    window: int = 6
    quoted: float = 0.3
    reported: float = 0.6
    addressed: float = 1.5

    def factor(self, before: str, after: str) -> float:
        """Return the weight multiplier for a match, given the text before and after it."""
        context_words = set(re.findall(r"\w+", f"{before} {after}"))
        discounts = []
        if _OPEN_QUOTE.search(before) and _CLOSE_QUOTE.match(after):
            discounts.append(self.quoted)
        if context_words & _REPORTING_WORDS:
            discounts.append(self.reported)
        if discounts:
            return math.prod(discounts)
        return self.addressed if context_words & _SECOND_PERSON_WORDS else 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its scoring parameters. The defaults suit a hand-curated term list."""

    terms: Mapping[str, float]
    """Lowercase terms mapped to weights of at most 1."""
    harmless: frozenset[str] = frozenset()
    """Allowlist of harmless words that resemble a term."""
    near_miss_factors: Mapping[str, float] = field(default_factory=dict)
    """Multipliers that down-weight fuzzy matches of terms prone to false positives."""
    coefficients: tuple[float, float, float] = (-4.0, 5.5, 4.5)
    """The intercept and the coefficients for exact and fuzzy match evidence, in log odds."""
    context: ContextWeights = field(default_factory=ContextWeights)

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score``, ``exact`` and ``misspelt`` evidence, and ``matches``."""
        broadcast = SparkSession.active().sparkContext.broadcast(self)
        return make_text_udf(
            lambda texts: broadcast.value.assess_all(texts), _SCORE_TYPE
        )(text)

    def assess_all(self, texts: list[str]) -> pa.StructArray:
        """Score one chunk of texts.

        Each word is scored by its highest-weighted occurrence. Repeats can at most double that for
        an exact match, and add nothing for a fuzzy match. Long texts always contain weak fuzzy
        matches, so their contributions decay geometrically by rank.
        """
        matches = self._evidence(texts)
        evidence = np.zeros((2, len(texts)))
        exact, misspelt = evidence
        for row, words in enumerate(matches):
            exact[row] = sum(
                min(sum(v), 2 * max(v)) for w, v in words.items() if w in self.terms
            )
            fuzzy = sorted(
                (max(v) for w, v in words.items() if w not in self.terms), reverse=True
            )
            misspelt[row] = sum(
                value * _NEAR_MISS_DECAY**rank for rank, value in enumerate(fuzzy)
            )
        log_odds = self.coefficients[0] + self.coefficients[1:] @ evidence
        return struct_array(
            score=logistic(log_odds),
            exact=exact,
            misspelt=misspelt,
            matches=pa.array(map(sorted, matches), pa.list_(pa.string())),
        )

    @cached_property
    def lexicon(self) -> FuzzyLexicon:
        """The fuzzy matching automaton. Term ids follow the order of ``terms``."""
        return FuzzyLexicon(list(self.terms))

    def _evidence(self, texts: list[str]) -> list[dict[str, list[float]]]:
        lowercased = [f"{text.lower()}\n" for text in texts]
        joined = "".join(lowercased)
        offsets = lengths_to_offsets([*map(len, lowercased)])
        codes = code_points(joined)
        starts, ends = word_bounds(codes)
        term_ids, edits = self.lexicon.match(codes, starts, ends)

        hits = np.flatnonzero(term_ids >= 0)
        doc_idx = np.searchsorted(offsets, starts[hits], "right") - 1
        # A context window extends up to the nearest words outside it, clipped to its own text.
        padding = self.context.window + 1
        lows = np.concatenate((np.zeros(padding, int), ends))[hits]
        highs = np.concatenate((starts, np.full(padding, len(joined))))[hits + padding]
        lows = lows.clip(min=offsets[doc_idx])
        highs = highs.clip(max=offsets[doc_idx + 1])

        term_ids, edits = term_ids[hits], edits[hits]
        discounts = np.array(
            [self.near_miss_factors.get(term, 1.0) for term in self.terms]
        )[term_ids]
        weights = np.array([*self.terms.values()])[term_ids]
        weights = weights * np.where(edits > 0, discounts / edits.clip(min=1), 1)
        matches: list[dict[str, list[float]]] = [{} for _ in texts]
        spans = np.column_stack(
            (doc_idx, lows, starts[hits], ends[hits], highs)
        ).tolist()
        for weight, (row, low, start, end, high) in zip(
            weights.tolist(), spans, strict=True
        ):
            word = joined[start:end]
            if word not in self.harmless:
                factor = self.context.factor(joined[low:start], joined[end:high])
                matches[row].setdefault(word, []).append(weight * factor)
        return matches


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a 0-to-1 toxicity ``score`` for the full ``text`` and the matched words as ``matches``.

    Null or empty text gets the same low baseline score as any text without matches. A match's
    weight is independent of its position and the text length. Rows are scored independently, so
    duplicates get the same score.

    Empty input returns no rows. Existing columns are kept unless an added column shares their name.
    """
    scored = pack_row(docs, found=model.assess("text"))
    return unpack_row(
        scored, {"score": F.col("found.score"), "matches": F.col("found.matches")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, unchanged."""
    return docs.filter(model.assess("text")["score"] < threshold)


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of alphanumeric runs, allowing single mask characters inside."""
    in_word = np.concatenate(([False], in_category("LMN").take(codes), [False]))
    mask_idx = np.flatnonzero(np.isin(codes, _MASK_CHARS, kind="sort")) + 1
    in_word[mask_idx] = in_word[mask_idx - 1] & in_word[mask_idx + 1]
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))
