"""DataFrame helpers shared by the corpus jobs."""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import utf8
from tallyhouse.scratch import interim_tables, stage
from tallyhouse.session import session_settings

KEY_TYPE = "struct<unnamed: boolean, id: bigint, hash: bigint>"


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted when a query ends, not at a later GC."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {config_key: "true"})


def materialise(df: DataFrame, is_result: bool = False) -> DataFrame:
    """Write ``df`` to shared storage and clean up the shuffle files used to compute it.

    A materialised table survives executor loss and has a known size. Spark broadcasts it if it
    is small and otherwise applies skew join optimisation, which it does not do for a join that
    directly follows an aggregation.
    """
    with shuffle_cleanup(df.sparkSession):
        return stage(df, is_result)


def materialised(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialise its result and then drop its intermediate tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        with interim_tables(SparkSession.active()):
            return materialise(step(*args, **kwargs), is_result=True)

    return wrapper


def row_key(id_col: str, *content_cols: Column) -> Column:
    """Build a key that distinguishes rows with duplicate or null ids. Sorts by id, nulls last."""
    return F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).cast("bigint").alias("id"),
        F.xxhash64(*content_cols).alias("hash"),
    )


def document_key() -> Column:
    """Build a row key from ``doc_id`` and ``text``."""
    return row_key("doc_id", utf8("text"))


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, then add ``columns``."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_row(df: DataFrame, columns: Mapping[str, Column] | None = None) -> DataFrame:
    """Reverse ``pack_row``. The given columns replace those of the same name or are appended."""
    extra_cols = dict(columns or {})
    row_cols = [
        extra_cols.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *row_cols, *(column.alias(name) for name, column in extra_cols.items())
    )


def unit_hash(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53
