"""Operators that rename or transform columns without dropping rows."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import null_if_missing
from tallyhouse.functions.constants import quoted
from tallyhouse.functions.csv_text import BYTE_ORDER_MARK_PATTERN


def select_named(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by name in a single Spark call, reducing overhead for hundreds of columns."""
    return df.selectExpr(*map(quoted, columns))


def strip_header_bom(df: DataFrame) -> DataFrame:
    """Strip a byte-order mark, including a mis-decoded one, from the first column name."""
    first_column, *other_columns = df.columns
    return df.toDF(re.sub(BYTE_ORDER_MARK_PATTERN, "", first_column), *other_columns)


def nullify_missing_tokens(
    df: DataFrame, columns: Iterable[str], tokens: Sequence[str] | None = None
) -> DataFrame:
    """Replace missing-value tokens with null. Defaults to the tokens used by the feeds."""
    return df.withColumns({name: null_if_missing(name, tokens) for name in columns})


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the mapped columns, in mapping order."""
    return df.select(
        *(F.col(source).alias(target) for source, target in mapping.items())
    )


def cast_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast string columns to 64-bit integers. Invalid values become null."""
    return df.withColumns({name: F.col(name).try_cast("bigint") for name in columns})


def upper_case(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert string columns to upper case, preserving accents and whitespace."""
    return df.withColumns({name: F.upper(name) for name in columns})


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Spark inlines a projected expression into every filter that references it. Wrapping the
    expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
