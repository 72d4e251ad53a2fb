"""Intermediate results, kept under ``spark.checkpoint.dir`` so that they outlive an executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.folders import Folder
from tallyhouse.session import is_local, session_settings

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Concurrent writers let a task skip sorting by partition column when there are few partitions.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Staging folders of the active ``interim_tables`` scopes, innermost last.
_STAGING_SCOPES: ContextVar[tuple[str, ...]] = ContextVar("blocks", default=())


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Best when all columns are read back.

    Use ``stage`` for iterative joins. A checkpoint retains Spark's size estimate and each join
    multiplies the estimates, so the number soon grows large enough to stall query planning.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_scratch_root(df.sparkSession))
    return df.checkpoint()


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[None]:
    """Open a staging scope. Tables that this thread stages inside it are deleted on exit."""
    with Folder(spark, _get_scratch_root(spark)).passing_subfolder(
        "tallyhouse"
    ) as folder:
        token = _STAGING_SCOPES.set((*_STAGING_SCOPES.get(), folder))
        try:
            yield
        finally:
            _STAGING_SCOPES.reset(token)


def stage(
    df: DataFrame, is_result: bool = False, divided_by: str | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet. Best for large datasets that benefit from column pruning.

    With ``is_result``, the table outlives the innermost ``interim_tables`` scope. ``divided_by``
    names a low-cardinality column to partition by, which enables partition pruning.
    """
    scopes = _STAGING_SCOPES.get()[:-1] if is_result else _STAGING_SCOPES.get()
    path = f"{scopes[-1] if scopes else create_scratch_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    if divided_by is None:
        df.write.parquet(path)
    else:
        with session_settings(df.sparkSession, _CONCURRENT_WRITER_CONF):
            df.write.partitionBy(divided_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared scratch root, kept until the application exits."""
    return Folder(spark, _get_scratch_root(spark)).temporary_subfolder("tallyhouse")


def _get_scratch_root(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")
