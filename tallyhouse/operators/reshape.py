"""Reshape DataFrames from wide to long format."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.constants import constant_array, quoted


def pack_columns(names: Iterable[str]) -> Column:
    """Pack the named columns into an array, using a single call regardless of column count."""
    return F.expr(f"array({', '.join(map(quoted, names))})")


def unpivot_wide(
    df: DataFrame, id_cols: Sequence[str], variable_col: str, value_col: str
) -> DataFrame:
    """Unpivot all columns except ``id_cols`` into rows, keeping nulls.

    ``DataFrame.unpivot`` generates code for each column, which is slow for hundreds of columns.
    This explodes a single array instead.
    """
    unpivot_cols = [name for name in df.columns if name not in id_cols]
    exploded = df.select(
        *id_cols, F.posexplode(pack_columns(unpivot_cols)).alias("_index", value_col)
    )
    name = constant_array(unpivot_cols, "string")[F.col("_index")]
    return exploded.select(*id_cols, name.alias(variable_col), value_col)
