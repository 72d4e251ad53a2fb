"""Language identification by nearest centroid.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. The
documents of each language are clustered, since its prose, lists and junk lie far apart, and a text
is assigned the language of the centroid with the highest cosine similarity. The prediction is
rejected if the distance clearly exceeds that of training texts with as many distinct n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    list_array,
    to_matrix,
    parent_indices,
    struct_array,
)
from tallyhouse.llm.characters import code_points, in_category
from tallyhouse.llm.frames import pack_row, unit_hash, unpack_row
from tallyhouse.llm.tasks import (
    decoded,
    map_batches,
    map_groups,
    chunk_slices,
    make_text_udf,
    utf8,
)

UNDETERMINED = "und"

_BUCKET_BITS = 15
_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_MULTIPLIER = np.uint32(0x9E3779B1)
# Rejection radii are stored for texts with 1, 2, 4, ... distinct n-grams.
_LOG_SIZES = np.arange(_BUCKET_BITS + 1)
_MIN_MARGIN = 0.1
# Caps the model at 128 MB, since it is broadcast to every executor.
_MAX_CENTROIDS = 1024

_VECTOR_TYPE = "struct<buckets: array<int>, weights: array<float>>"
_PROFILE_SCHEMA = "lang string, centroid array<float>, radii array<double>"
_PREDICTION_TYPE = "struct<nearest: string, score: double, rejected: boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and, for each column of ``centroids``, its language and rejection radii."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: np.ndarray

    def judge(self, text: str) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the match is rejected."""
        buckets, weights = _tfidf_vector(self.idf, text)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = weights @ self.centroids.take(buckets, axis=0)
        best = cosines.argmax()
        radius = np.interp(np.log2(len(buckets)), _LOG_SIZES, self.radii[best])
        cosine = min(float(cosines[best]), 1.0)
        return self.languages[best], cosine, bool(cosine == 0 or 1 - cosine > radius)


def train_language_model(
    docs: DataFrame, centroids_per_language: int = 4, sample_per_language: int = 1000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null in either or no letters.

    Document frequencies are counted over all rows. The centroids and radii of a language are
    fitted on at most ``sample_per_language`` of its distinct texts, sampled by hash.
    """
    labelled_df = docs.select("lang", "text").dropna()
    text_counts = labelled_df.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
    max_languages = _MAX_CENTROIDS // centroids_per_language
    text_counts = dict(text_counts.take(max_languages + 1))
    if len(text_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer centroids each"
        )
    idf = _inverse_document_frequencies(labelled_df)

    # Downsample before ranking so that a dominant language does not skew its window partition.
    count_map = F.create_map(
        *(F.lit(value) for entry in text_counts.items() for value in entry)
    )
    sample_fraction = (
        1.2 * sample_per_language / count_map.cast("map<string, bigint>")[F.col("lang")]
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = (
        labelled_df.withColumn("draw", unit_hash("text"))
        .filter(F.col("draw") < sample_fraction)
        .dropDuplicates(["lang", "draw"])
        .select(
            "lang",
            "draw",
            make_text_udf(partial(_tfidf_vectors, idf), _VECTOR_TYPE)("text").alias(
                "v"
            ),
        )
        .withColumn("place", rank)
        .filter(F.col("place") <= sample_per_language)
        .select("lang", "place", "v.*")
    )
    fit = partial(_fit_language, centroids_per_language)
    profiles = (
        map_groups(sample, ["lang"], fit, _PROFILE_SCHEMA).toArrow().sort_by("lang")
    )
    if not profiles.num_rows:
        return LanguageModel(
            idf, [], np.empty((_BUCKETS, 0)), np.empty((0, len(_LOG_SIZES)))
        )
    centroids = np.ascontiguousarray(to_matrix(profiles["centroid"]).T)
    return LanguageModel(
        idf, profiles["lang"].to_pylist(), centroids, to_matrix(profiles["radii"])
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full ``text``, adding ``nearest``, its cosine ``score`` and ``language``.

    ``language`` is the nearest language, or ``und`` if the text is rejected as too distant. Both
    are ``und``, with a score of 0, if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first. Rows are classified independently.

    Empty input returns no rows. Existing columns are preserved unless an output column has the
    same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str]) -> pa.Array:
        nearest, score, rejected = map(
            pa.array, zip(*map(broadcast_model.value.judge, texts), strict=True)
        )
        return struct_array(nearest=nearest, score=score, rejected=rejected)

    predictions = pack_row(
        docs, verdict=make_text_udf(predict, _PREDICTION_TYPE)("text")
    )
    nearest = F.col("verdict.nearest")
    score = F.col("verdict.score")
    language = F.when(F.col("verdict.rejected"), UNDETERMINED).otherwise(nearest)
    return unpack_row(
        predictions, {"nearest": nearest, "score": score, "language": language}
    )


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets and their counts. Each run of non-letters is one separator."""
    codes = code_points(f" {text.lower()} ")
    if not in_category("L").take(codes).any():
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    in_word = in_category("LM").take(codes)
    codes = (codes * in_word)[in_word | np.concatenate(([True], in_word[:-1]))]
    hashes = [codes * _MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + codes[offset:] + offset) * _MULTIPLIER)
    hashes[0] = hashes[0][codes != 0]
    return np.unique(np.concatenate(hashes) >> (32 - _BUCKET_BITS), return_counts=True)


def _tfidf_vector(idf: np.ndarray, text: str) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = _ngram_counts(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return buckets, weights / np.linalg.norm(weights)


def _tfidf_vectors(idf: np.ndarray, texts: list[str]) -> pa.Array:
    buckets, weights = zip(*(_tfidf_vector(idf, text) for text in texts), strict=True)
    offsets = lengths_to_offsets([*map(len, buckets)])
    return struct_array(
        buckets=list_array(np.concatenate(buckets).astype(np.int32), offsets),
        weights=list_array(np.concatenate(weights), offsets),
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An extra bucket at the end holds the total document count.
        doc_freqs = np.zeros(_BUCKETS + 1, np.int64)
        for batch in batches:
            doc_freqs[_BUCKETS] += len(batch)
            for chunk in chunk_slices(batch["text"]):
                for text in decoded(batch["text"][chunk]):
                    doc_freqs[_ngram_counts(text)[0]] += 1
        seen_buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"bucket": seen_buckets, "documents": doc_freqs[seen_buckets]}
        )

    texts = docs.select(utf8("text").alias("text"))
    counts = map_batches(texts, count_documents, "bucket bigint, documents bigint")
    counts = (
        counts.groupBy("bucket").agg(F.sum("documents").alias("documents")).toArrow()
    )
    doc_freqs = np.zeros(_BUCKETS + 1)
    doc_freqs[counts["bucket"].to_numpy()] = counts["documents"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_language(clusters: int, sample: pa.Table) -> pa.Table:
    sample = sample.filter(
        pc.greater(pc.list_value_length(sample["buckets"]), 0)
    ).sort_by("place")
    centroids = np.empty((0, _BUCKETS), np.float32)
    radii = np.empty(0)
    if sample.num_rows:
        sizes = pc.list_value_length(sample["buckets"]).to_numpy()
        buckets, weights = (
            pc.list_flatten(sample[c]).to_numpy() for c in ("buckets", "weights")
        )
        centroids, cosines = _spherical_k_means(buckets, weights, sizes, clusters)
        radii = _rejection_radii(np.log2(sizes), 1 - cosines)
    row_offsets = np.arange(len(centroids) + 1)
    return pa.table(
        {
            "lang": sample["lang"][: len(centroids)],
            "centroid": list_array(
                centroids.astype(np.float32).ravel(), row_offsets * _BUCKETS
            ),
            "radii": list_array(
                np.tile(radii, len(centroids)), row_offsets * len(radii)
            ),
        }
    )


def _spherical_k_means(
    buckets: np.ndarray, weights: np.ndarray, sizes: np.ndarray, clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster sparse vectors and return unit centroids and each vector's best cosine similarity.

    Clusters are initialised from size quantiles and updated until total similarity stops rising.
    The returned similarities use leave-one-out centroids, to reflect how unseen texts would score.
    """
    row_indices = parent_indices(sizes)
    starts = lengths_to_offsets(sizes)[:-1]
    labels = np.argsort(np.argsort(sizes, kind="stable")) * clusters // len(sizes)
    objective = 0.0
    while True:
        sums = np.bincount(
            labels[row_indices] * _BUCKETS + buckets, weights, clusters * _BUCKETS
        )
        sums = sums.reshape(clusters, _BUCKETS)[np.unique(labels)]
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        dot_products = np.array(
            [np.add.reduceat(row[buckets] * weights, starts) for row in sums]
        )
        cosines = dot_products / norms
        if cosines.max(axis=0).sum() <= objective:
            break
        labels = cosines.argmax(axis=0)
        objective = cosines.max(axis=0).sum()
    is_member = np.unique(labels)[:, None] == labels
    leave_one_out_norms = np.sqrt(
        (norms**2 - is_member * (2 * dot_products - 1)).clip(min=1)
    )
    return sums / norms, ((dot_products - is_member) / leave_one_out_norms).max(axis=0)


def _rejection_radii(log_sizes: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Return the median distance per size bin, plus a margin that covers 99% of training texts."""
    size_bins = np.round(log_sizes)
    unique_bins = np.unique(size_bins)
    medians = [np.median(distances[size_bins == size_bin]) for size_bin in unique_bins]
    margin = np.quantile(distances - np.interp(log_sizes, unique_bins, medians), 0.99)
    return np.interp(_LOG_SIZES, unique_bins, medians) + max(margin, _MIN_MARGIN)
