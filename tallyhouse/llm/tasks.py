"""Helpers for running NumPy code on executors over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import Folder
from tallyhouse.scratch import create_scratch_folder

# Process text in chunks of about this size, since peak memory is many times the input size.
_CHUNK_BYTES = 2 * 2**20


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("binary"), F.lit(b""))


def decoded(texts: pa.Array) -> list[str]:
    """Decode binary values to strings, replacing invalid UTF-8 with U+FFFD."""
    return [data.decode(errors="replace") for data in texts.to_pylist()]


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices, ending each once it holds at least ``_CHUNK_BYTES``."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = min(
            int(np.searchsorted(end_offsets, start_offset + _CHUNK_BYTES)) + 1,
            len(texts),
        )
        yield slice(start, stop)
        start = stop


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that maps Arrow arrays, one per argument, to an array of the same length."""
    _ship_library(SparkSession.active().sparkContext)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return F.arrow_udf(process_batch, return_type)


def make_text_udf(
    func: Callable[[list[str]], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF that processes one text column in chunks, treating null as empty."""
    _ship_library(SparkSession.active().sparkContext)

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in chunk_slices(texts):
                yield func(decoded(texts[row_slice]))

    udf = F.arrow_udf(process_chunks, return_type)
    return lambda text: udf(utf8(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of record batches."""
    _ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must bound the group size."""
    _ship_library(df.sparkSession.sparkContext)

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames by ``keys``. Either side may be empty."""
    _ship_library(left.sparkSession.sparkContext)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return func(left_group, right_group)

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


@cache
def _ship_library(context: SparkContext) -> None:
    """Ship this package to the executors so that they do not need it installed."""
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files(package), package):
            archive.writestr(name, source)
    spark = SparkSession.active()
    folder = create_scratch_folder(spark)
    Folder(spark, folder).create_file(f"{package}-tasks.zip", zip_buffer.getvalue())
    context.addPyFile(f"{folder}/{package}-tasks.zip")


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
