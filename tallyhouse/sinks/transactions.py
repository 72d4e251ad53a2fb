"""Atomic batch inserts through any Python DB-API module.

Spark's JDBC sink commits a whole task or fails the job. With this sink, the database can reject a
single batch for any reason while the executors continue with the remaining batches.
"""

import importlib
import itertools
import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass, field
from functools import cache
from types import ModuleType
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.batches import BATCH_ID
from tallyhouse.operators.ordering import ROW_NO
from tallyhouse.scratch import checkpoint

_LOG = logging.getLogger(__name__)

# Each batch is recorded here in the same transaction as its rows, making task retries idempotent.
LEDGER_DDL = """CREATE TABLE IF NOT EXISTS load_ledger (
    load_id VARCHAR(64) NOT NULL,
    table_name VARCHAR(64) NOT NULL,
    batch_id BIGINT NOT NULL,
    PRIMARY KEY (load_id, table_name, batch_id))"""

# Number of consecutive batches that one connection inserts in order.
_BATCHES_PER_BLOCK = 2_000
# Seconds to wait before each ledger lookup attempt, since a lock can block the lookup too.
_LEDGER_RETRY_DELAYS = (0, 0.1, 0.5)
# Maximum number of bind parameters per statement that all common databases support.
_MAX_PARAMS_PER_STATEMENT = 999

_BATCH_LOG_SCHEMA = pa.schema(
    [(BATCH_ID, pa.int64()), ("n_rows", pa.int64()), ("refusal", pa.string())]
)


@dataclass(frozen=True)
class LiveDatabase:
    """A database that every executor can connect to through the named DB-API module."""

    module: str
    arguments: Mapping[str, Any] = field(repr=False)
    """Keyword arguments for the module's ``connect``. Autocommit must be off."""
    on_connect: Sequence[str] = ()
    """Initialization statements to run on every new connection."""
    generated_key_type: str = "BIGINT AUTO_INCREMENT"
    """This database's DDL type for an auto-generated key."""
    max_connections: int = 8
    batches_per_commit: int = 1
    """If greater than 1, batches share a transaction and its locks, each with its own savepoint."""

    def __post_init__(self) -> None:
        if self.batches_per_commit < 1:
            raise ValueError(
                f"batches_per_commit is at least 1, not {self.batches_per_commit}"
            )

    @property
    def api(self) -> ModuleType:
        """The DB-API module."""
        return importlib.import_module(self.module)

    def execute(self, *statements: str) -> None:
        """Run and commit statements that return no rows, such as DDL."""
        with closing(self.api.connect(**self.arguments)) as connection:
            self._run(connection, statements)

    def offer(self, *statements: str) -> None:
        """Like ``execute``, but only log statement errors. A failure to connect still raises."""
        with closing(self.api.connect(**self.arguments)) as connection:
            try:
                self._run(connection, statements)
            except self.api.Error as error:
                _LOG.warning("the database refused a statement: %s", error)

    def _run(self, connection: Any, statements: Sequence[str]) -> None:
        for statement in [*self.on_connect, *statements]:
            connection.cursor().execute(statement)
        connection.commit()


def sqlite_database(path: str, lock_timeout: float = 600) -> LiveDatabase:
    """Configure a SQLite database for trial loads. All executors must have ``path`` mounted."""
    return LiveDatabase(
        "sqlite3",
        {"database": path, "timeout": lock_timeout},
        on_connect=[
            "PRAGMA foreign_keys = ON",
            "PRAGMA journal_mode = PERSIST",
            "PRAGMA synchronous = OFF",
        ],
        generated_key_type="INTEGER",
        batches_per_commit=_BATCHES_PER_BLOCK,
    )


def insert_batches(
    batched_df: DataFrame,
    database: LiveDatabase,
    table: str,
    columns: Sequence[str],
    load_id: str,
) -> DataFrame:
    """Insert each batch atomically and return a log with one row per batch.

    A rejected batch is rolled back and logged with its error in ``refusal``. A lost connection
    fails the task instead. Batches already committed under the same ``load_id`` are skipped and
    logged as inserted. If a lock blocks the ledger lookup, they are logged as rejected instead;
    rerunning with the same ``load_id`` corrects the log without inserting duplicates.
    """
    # Not every driver can bind dates and decimals, but every database parses them from strings.
    columns_to_cast = {
        name
        for name, dtype in batched_df.dtypes
        if dtype.startswith(("date", "decimal"))
    }
    values = [
        F.col(name).cast("string") if name in columns_to_cast else name
        for name in columns
    ]
    block_id = F.expr(f"{BATCH_ID} div {_BATCHES_PER_BLOCK}")
    sorted_df = batched_df.repartition(
        database.max_connections, block_id
    ).sortWithinPartitions(ROW_NO)
    log_df = sorted_df.select(BATCH_ID, *values).mapInArrow(
        _make_partition_inserter(database, table, columns, load_id),
        f"{BATCH_ID} bigint, n_rows bigint, refusal string",
    )
    return checkpoint(log_df).withColumn("inserted", F.col("refusal").isNull())


def _make_partition_inserter(
    database: LiveDatabase, table: str, columns: Sequence[str], load_id: str
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package."""
    api = database.api
    connect_kwargs = dict(database.arguments)
    on_connect = list(database.on_connect)
    placeholder = "?" if api.paramstyle == "qmark" else "%s"
    ledger_lookup_sql = (
        "SELECT 1 FROM load_ledger "
        f"WHERE load_id = {placeholder} AND table_name = {placeholder} AND batch_id = {placeholder}"
    )
    ledger_insert_sql = (
        f"INSERT INTO load_ledger VALUES ({placeholder}, {placeholder}, {placeholder})"
    )
    num_columns = len(columns)
    batches_per_commit = database.batches_per_commit
    insert_prefix = f"INSERT INTO {table} ({', '.join(columns)}) VALUES "
    row_placeholders = f"({', '.join([placeholder] * num_columns)})"
    params_per_statement = (
        max(_MAX_PARAMS_PER_STATEMENT // num_columns, 1) * num_columns
    )

    def split_by_batch_id(chunk: pa.RecordBatch) -> Iterator[tuple[int, list]]:
        values = [None] * (chunk.num_rows * num_columns)
        for index, column in enumerate(chunk.columns[1:]):
            # Converting via NumPy is much faster, but only lossless for these types.
            is_numpy_safe = pa.types.is_integer(column.type) or pa.types.is_string(
                column.type
            )
            if is_numpy_safe and not column.null_count:
                values[index::num_columns] = column.to_numpy(
                    zero_copy_only=False
                ).tolist()
            else:
                values[index::num_columns] = column.to_pylist()
        runs = pc.run_end_encode(chunk.column(0))
        bounds = itertools.pairwise([0, *runs.run_ends.to_pylist()])
        for batch_id, (start, end) in zip(runs.values.to_pylist(), bounds, strict=True):
            yield batch_id, values[start * num_columns : end * num_columns]

    def iter_batches(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list]]:
        """Yield each batch's ID and its values, flattened in row-major order."""
        parts = itertools.chain.from_iterable(map(split_by_batch_id, chunks))
        for batch_id, batch_parts in itertools.groupby(parts, key=lambda part: part[0]):
            yield batch_id, list(
                itertools.chain.from_iterable(values for _, values in batch_parts)
            )

    def insert_rows(cursor, values: list) -> None:
        for start in range(0, len(values), params_per_statement):
            params = values[start : start + params_per_statement]
            cursor.execute(
                insert_prefix
                + ", ".join([row_placeholders] * (len(params) // num_columns)),
                params,
            )

    def is_in_ledger(connection, ledger_key: tuple) -> bool:
        for delay in _LEDGER_RETRY_DELAYS:
            time.sleep(delay)
            with suppress(api.Error):
                cursor = connection.cursor()
                cursor.execute(ledger_lookup_sql, ledger_key)
                return bool(cursor.fetchall())
            connection.rollback()
        return False

    def try_insert_batch(
        connection, init_connection: Callable, batch_id: int, values: list
    ) -> str | None:
        cursor = connection.cursor()
        ledger_key = (load_id, table, batch_id)
        is_new = False
        try:
            init_connection()
            cursor.execute(ledger_insert_sql, ledger_key)
            is_new = True
            insert_rows(cursor, values)
            connection.commit()
        except api.Error as error:
            connection.rollback()
            return (
                str(error)
                if is_new or not is_in_ledger(connection, ledger_key)
                else None
            )
        return None

    def try_insert_with_savepoint(cursor, batch_id: int, values: list) -> str | None:
        error_message = None
        cursor.execute("SAVEPOINT one_batch")
        cursor.execute(ledger_insert_sql, (load_id, table, batch_id))
        try:
            insert_rows(cursor, values)
        except api.Error as error:
            error_message = str(error)
            cursor.execute("ROLLBACK TO SAVEPOINT one_batch")
        cursor.execute("RELEASE SAVEPOINT one_batch")
        return error_message

    def try_insert_group(
        connection, init_connection: Callable, group: Sequence[tuple]
    ) -> list[str | None]:
        """Commit batches together. On an error outside the row inserts, retry each separately."""
        if len(group) > 1:
            try:
                init_connection()
                cursor = connection.cursor()
                # SQLite commits when its outermost savepoint is released.
                cursor.execute("SAVEPOINT all_batches")
                error_messages = [
                    try_insert_with_savepoint(cursor, *batch) for batch in group
                ]
                connection.commit()
                return error_messages
            except api.Error:
                connection.rollback()
        return [
            try_insert_batch(connection, init_connection, *batch) for batch in group
        ]

    def process_batches(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        with closing(api.connect(**connect_kwargs)) as connection:
            # These statements can also fail on a lock, so retry with each batch until they succeed.
            @cache
            def init_connection() -> None:
                for statement in on_connect:
                    connection.cursor().execute(statement)

            for group in itertools.batched(iter_batches(chunks), batches_per_commit):
                error_messages = try_insert_group(connection, init_connection, group)
                for (batch_id, values), error_message in zip(
                    group, error_messages, strict=True
                ):
                    yield batch_id, len(values) // num_columns, error_message

    def insert_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = process_batches(chunks)
        while entries := list(itertools.islice(results, _BATCHES_PER_BLOCK)):
            yield pa.record_batch(
                list(zip(*entries, strict=True)), schema=_BATCH_LOG_SCHEMA
            )

    return insert_partition
