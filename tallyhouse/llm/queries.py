"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import warc
from tallyhouse.llm.bpe import BytePairTokenizer
from tallyhouse.llm.embedding_dedup import PStableLSH, cluster_by_embedding
from tallyhouse.llm.frames import materialise
from tallyhouse.llm.jaccard_join import cluster_by_jaccard
from tallyhouse.llm.language import identify_language, train_language_model
from tallyhouse.llm.mixing import word_count
from tallyhouse.llm.pre_tokens import tokenizer_file
from tallyhouse.llm.recipe import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    plan_curriculum,
    is_language_holdout,
    is_toxicity_holdout,
    build_toxicity_model,
)
from tallyhouse.llm.repeated_spans import remove_repeats
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.top_k import quantise, top_inner_products
from tallyhouse.llm.toxicity import THRESHOLD, score_toxicity
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sources.tables import read_table


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length ``limit``."""
    path = tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_language_holdout()))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_language_holdout().alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        (F.col("language") != F.col("nearest")).alias("rejected"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str, min_bytes: int = 200) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a hash of the remaining bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, min_bytes).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        _length("removed").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def jaccard_join(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, using five-word shingles."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"), threshold)


def warc_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write pages to WARC with payload deduplication, then read them back into a page index."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, target or create_scratch_folder(spark))
    return warc.build_page_index(warc.read_archives(archives, with_payload=False))


def top_k_search(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Return the top ``k`` matches for each embedding whose id is a multiple of ``every``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return hashes of the token ids and decoded text."""
    tokenizer = BytePairTokenizer(
        spark, tokenizer_file(ENCODING_TOKENIZER, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    tokenized = docs.select("doc_id", tokenizer.round_trip("text").alias("coded"))
    ids_csv = F.concat_ws(",", F.col("coded.ids").cast("array<string>"))
    return tokenized.select(
        "doc_id",
        _length("coded.ids").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, build_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples per document, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialise(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_curriculum(doc_sizes, F.col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.get("positions", 0).alias("first_position"),
    )
    return plan.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def embedding_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag the ones to keep."""
    return cluster_by_embedding(
        read_table(spark, data_dir, "embeddings"), PStableLSH(threshold)
    )


def _length(array_col: str) -> Column:
    return F.size(array_col).cast("bigint")
