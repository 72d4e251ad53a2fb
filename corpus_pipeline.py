"""Filter, deduplicate, mix and tokenize raw documents.

Each stage takes the previous stage's output, plus the raw table directory for any other inputs.
Results are checkpointed as Parquet on shared storage, so losing an executor recomputes at most
part of one stage. All stages except the last return only the ``documents`` columns. Long texts
are not truncated, null ids and duplicate rows get no special handling, and empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import recipe
from tallyhouse.llm.bpe import BytePairTokenizer
from tallyhouse.llm.frames import shuffle_cleanup
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.mixing import training_order, word_count
from tallyhouse.llm.pre_tokens import tokenizer_file
from tallyhouse.llm.repeated_spans import remove_repeats
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.scratch import interim_tables, create_scratch_folder
from tallyhouse.session import get_session
from tallyhouse.sinks.store import TableStore, Table
from tallyhouse.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs.select(*COLUMNS), recipe.build_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Texts with no words are all kept."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte substrings and drop documents left empty as a result.

    Documents with no duplicated spans pass through unchanged, even if their text is null or empty.
    """
    is_modified = F.size("removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    deduped_df = remove_repeats(docs.select(*COLUMNS)).withColumn("n_chars", n_chars)
    return deduped_df.filter(~is_modified | (F.col("text") != "")).select(*COLUMNS)


def mixed_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled up to twice according to the source mix.

    A null source is treated as a separate source. Texts with no words are excluded.
    """
    plan = recipe.plan_curriculum(docs.select(*COLUMNS), word_count("text"))
    return training_order(plan).select(*COLUMNS)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``ids`` and flag whether it round-trips. Null text yields no ids."""
    tokenizer = BytePairTokenizer(spark, tokenizer_file(recipe.ENCODING_TOKENIZER))
    encoded_df = docs.select(*COLUMNS, tokenizer.round_trip("text").alias("coded"))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        "coded.ids",
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed_by_curriculum),
    ("bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    If ``target`` is set, each stage's output is saved there under the stage name, and an
    interrupted run resumes after the last completed stage.
    """
    store = TableStore(spark, target or create_scratch_folder(spark))
    if store.notes.get("documents_of", sf_dir) != sf_dir:
        raise ValueError(f"{target} holds the corpus of {store.notes['documents_of']}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store.tables():
            with interim_tables(spark), shuffle_cleanup(spark), store.transaction():
                result = stage(spark, docs, sf_dir)
                store.replace(Table.like(result, name), result)
                store.notes["documents_of"] = sf_dir
        docs = store.read(store.tables()[name])
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="the folder for the results of the stages")
    options = parser.parse_args()
    run(get_session(), options.data_dir, options.target)
