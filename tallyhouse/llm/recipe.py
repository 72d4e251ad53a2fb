"""Production settings shared by the standalone queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import plan_mix, schedules_round_robin
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.llm.toxicity_training import train_toxicity_model
from tallyhouse.sources.tables import read_table

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"


def is_language_holdout() -> Column:
    """Flag the fifth of documents held out of language ID training. Null if the id is null."""
    return _fold_id(5) == 0


def is_toxicity_holdout() -> Column:
    """Flag the third of documents whose toxicity labels are held out. Null if the id is null."""
    return _fold_id(3) == 1


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and non-holdout labels in ``data_dir``."""
    labels = read_table(spark, data_dir, "labels").filter(~is_toxicity_holdout())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def plan_curriculum(docs: DataFrame, size: Column) -> DataFrame:
    """Plan a training mix of 1.5 times the corpus size, using each document at most twice.

    Source weights start equal and diverge linearly, giving overall weights of 3, 1 and 2,
    assigned round-robin.
    """
    schedules = schedules_round_robin((1, 5), (1, 1), (1, 3))
    return plan_mix(docs, size, schedules, budget=1.5, max_epochs=2)


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
