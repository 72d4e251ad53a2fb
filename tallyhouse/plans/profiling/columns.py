"""Profiling statistics for string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import is_digits, is_missing, get_missing_tokens
from tallyhouse.functions.constants import constant_array
from tallyhouse.operators.reshape import unpivot_wide

# 2**14 registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def profile_columns(
    df: DataFrame, high_cardinality: Sequence[str], low_cardinality: Sequence[str]
) -> DataFrame:
    """Count missing, digit-only and other values exactly, and estimate cardinality, per column.

    ``low_cardinality`` columns are pre-aggregated so that each distinct value is checked once.
    ``high_cardinality`` columns feed their HLL sketches directly to avoid shuffling their values.
    """
    unaggregated_df = _unpivot_columns(df, high_cardinality).withColumn(
        "count", F.lit(1)
    )
    value_counts_df = (
        _unpivot_columns(df, low_cardinality).groupBy("column_name", "cell").count()
    )
    # Add a zero-count placeholder so that every column gets a row even if the table is empty.
    placeholders_df = df.sparkSession.range(1).select(
        F.explode(constant_array([*high_cardinality, *low_cardinality], "string")),
        F.lit(None),
        F.lit(0),
    )

    cell, count = F.col("cell"), F.col("count")
    is_missing_cell = F.when(
        F.col("column_name") == "country_code",
        is_missing("cell", get_missing_tokens("country_code")),
    ).otherwise(is_missing("cell"))
    cells_df = (
        unaggregated_df.union(value_counts_df)
        .union(placeholders_df)
        .withColumn("cell", F.when(~is_missing_cell, cell))
    )
    n_missing = F.sum(F.when(cell.isNull(), count).otherwise(0))
    n_digits = F.sum(F.when(is_digits(cell), count).otherwise(0))
    return cells_df.groupBy("column_name").agg(
        n_missing.alias("n_missing"),
        n_digits.alias("n_digits"),
        (F.sum(count) - n_missing - n_digits).alias("n_other"),
        F.max(F.length(cell)).alias("max_length"),
        F.hll_sketch_estimate(F.hll_sketch_agg(cell, _HLL_LG_CONFIG_K)).alias(
            "approx_distinct"
        ),
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_wide(df.selectExpr(*columns), [], "column_name", "cell")
