"""Write web pages to ``.warc.zst`` archives and read those archives into DataFrames.

Executors stream the files through PyArrow, so they must be on a file system that PyArrow can open
by URI, such as HDFS, S3, GCS or a mount shared by all nodes.
"""

import hashlib
import io
import posixpath
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.frames import materialise
from tallyhouse.llm.tasks import map_batches, utf8
from tallyhouse.llm.warc_format import (
    format_digest,
    read_archive,
    serialize_record,
    write_archive,
)
from tallyhouse.session import get_shuffle_partitions

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 * 2**20

_ARCHIVES_SCHEMA = "path string, records bigint"
_RECORDS_SCHEMA = (
    "path string, offset bigint, headers map<string, string>, payload binary, "
    "payload_bytes bigint, payload_digest string, error string"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to new archives and return their manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    is stored as a response and the others as revisits of it. Rows that tie for that id are all
    responses, as are rows without an id if no duplicate has one. Null html becomes an empty
    payload, a null or empty url becomes ``about:blank``, and empty input produces no archives. An
    archive rolls over once it reaches ``archive_bytes`` uncompressed; larger pages are not split.
    All other columns are ignored, regardless of name.

    Files are renamed into place only when complete, and a retried task writes the same file names.
    Read from the returned manifest, which covers each record exactly once regardless of retries.
    """
    payloads = pages.select(
        F.col("page_id").cast("bigint"), "url", utf8("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.unhex(F.sha1("payload")))
    originals = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    df = payloads.join(materialise(originals), "digest", "left")
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_partition, f"{output_dir}/{uuid.uuid4().hex[:12]}", date, archive_bytes
    )
    df = df.withColumn("url", utf8("url")).sortWithinPartitions(
        "page_id", "digest", "url"
    )
    return materialise(map_batches(df, write, _ARCHIVES_SCHEMA))


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.zst`` file in a directory."""
    files = spark.read.load(
        directory, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.warc.zst"
    )
    return files.select("path")


def read_archives(
    archives: DataFrame, with_payload: bool = True, max_record_bytes: int = 2**30
) -> DataFrame:
    """Read the archives listed in ``path`` into one row per record, streaming each in one task.

    Each row has the ``path`` and ``offset`` of its frame, ``headers`` keyed by lower-case name,
    and the record's own ``payload`` with its ``payload_bytes`` and hex SHA-1 ``payload_digest``.
    A frame that is corrupt, too large or not a valid record produces a row with an ``error`` and
    no payload. Empty files produce no rows. Null paths are skipped, and duplicate paths are read
    once.
    """
    paths = archives.select("path").dropna()
    paths_df = paths.repartition(
        get_shuffle_partitions(archives.sparkSession), "path"
    ).distinct()
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))
    read = partial(_read_partition, schema, with_payload, max_record_bytes)
    return map_batches(paths_df, read, _RECORDS_SCHEMA)


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the archived pages, taking each revisit's payload metadata from its response.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``. Payload columns are null for a revisit whose response is not in ``records``. A
    record with an error fails the job, since skipping it would lose a page.
    """
    headers = F.col("headers")
    error_message = F.format_string("%s at byte %d: %s", "path", "offset", "error")
    record_type = F.when(F.col("error").isNull(), headers["warc-type"])
    entries = materialise(
        records.select(
            headers["warc-page-id"].try_cast("bigint").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            record_type.otherwise(F.raise_error(error_message)).alias("record_type"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
        )
    )
    responses = entries.where(F.col("record_type") == "response")
    targets = responses.withColumnRenamed("page_id", "refers_to").drop("record_type")
    revisits = (
        entries.where(F.col("record_type") == "revisit")
        .select("page_id", "record_type", "response_id")
        .join(
            materialise(targets.dropDuplicates(["response_id"])), "response_id", "left"
        )
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response_id")


def _write_partition(
    prefix: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    records = (_build_page_record(date, **page) for page in pages)
    sized_records = ((record, len(record)) for record in records)
    for index, archive_records in enumerate(
        _batch_by_size(sized_records, archive_bytes)
    ):
        uri = f"{prefix}-{TaskContext.get().partitionId():05d}-{index:03d}.warc.zst"
        fs, path = _resolve_filesystem(uri)
        directory = posixpath.dirname(path)
        temp_path = f"{directory}/_{uuid.uuid4().hex}"
        fs.create_dir(directory)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            write_archive(file, archive_records)
        fs.move(temp_path, path)
        yield pa.record_batch({"path": [uri], "records": [len(archive_records)]})


def _build_page_record(
    date: str,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    digest: bytes,
    original_id: int | None,
) -> bytes:
    def make_record_id(target_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_id}/{digest.hex()}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": format_digest(digest),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD % len(payload)
    if original_id in (None, page_id):
        return serialize_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
    }
    return serialize_record(headers | revisit_headers, http_head)


def _read_partition(
    schema: pa.Schema,
    with_payload: bool,
    max_record_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_sized_rows(uri: str) -> Iterator[tuple[dict, int]]:
        fs, path = _resolve_filesystem(uri)
        with io.BufferedReader(fs.open_input_file(path), 2**20) as file:
            for record in read_archive(file, max_record_bytes):
                row = {**vars(record), "path": uri}
                if record.payload is not None:
                    row["payload_bytes"] = len(record.payload)
                    row["payload_digest"] = hashlib.sha1(record.payload).hexdigest()
                if not with_payload:
                    row["payload"] = None
                header_bytes = sum(map(len, record.headers.values()))
                yield row, len(uri) + header_bytes + len(row["payload"] or b"")

    for batch in batches:
        for uri in batch["path"].to_pylist():
            for rows in _batch_by_size(iter_sized_rows(uri), _BATCH_BYTES):
                yield pa.RecordBatch.from_pylist(rows, schema)


def _batch_by_size[Item](
    sized_items: Iterable[tuple[Item, int]], limit: int
) -> Iterator[list[Item]]:
    """Group items into batches, flushing each once its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the file system and path for an absolute path or an unescaped Hadoop-style URI."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )
