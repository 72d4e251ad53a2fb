"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_one_edit_pairs(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the distinct ``text_a``, ``text_b`` pairs at edit distance 1 within each key.

    Each string is expanded into its single-character deletion variants. An insertion is found
    when a variant equals another original string, and a substitution when two strings have the
    same variant at the same position. The joins produce no false positives, and the alphabet
    size bounds how many strings share a variant.
    """
    text = F.col("text")
    distinct = df.select(*keys, F.col(column).alias("text")).distinct()
    positions = distinct.filter(text != "").withColumn(
        "gap", F.explode(F.sequence(F.lit(1), F.length(text)))
    )
    variants = positions.withColumn(
        "rest", F.overlay(text, F.lit(""), F.col("gap"), F.lit(1))
    )
    left = variants.withColumnRenamed("text", "text_a")
    right = variants.withColumnRenamed("text", "text_b")
    originals = distinct.select(*keys, text.alias("text_b"), text.alias("rest"))

    substitutions = left.join(right.hint("merge"), [*keys, "gap", "rest"]).filter(
        "text_a < text_b"
    )
    insertions = left.join(originals.hint("merge"), [*keys, "rest"])
    pair_cols = [*keys, "text_a", "text_b"]
    # Deleting either character of a doubled letter gives the same variant, so deduplicate the pairs.
    return substitutions.select(*pair_cols).unionByName(
        insertions.select(*pair_cols).distinct()
    )
