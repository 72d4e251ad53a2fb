"""Load input rows into the warehouse, with a batch log, quarantine tables and a report.

A load first stages its input rows in the warehouse, in load order. It then processes them in
steps, each of which atomically commits its accepted rows, rejected rows, batch log and progress.
An interrupted load can therefore resume from the warehouse alone, with the same batches and ids,
even if the source data has since changed. A load that overwrites existing tables writes to a
draft, so readers see the previous tables until its last step commits.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.batches import (
    BATCH_ID,
    REASON,
    LoadResult,
    assign_batches,
    build_load_report,
)
from tallyhouse.operators.joins import KeyCounts, count_keys
from tallyhouse.operators.ordering import (
    POSITION,
    ROW_NO,
    Numbering,
    build_numberings,
    with_positions,
)
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.warehouse.star import offers_from_feeds, estimate_sort_rows
from tallyhouse.plans.warehouse.tables import (
    DEATHS,
    TABLES,
    TableInputs,
    Warehouse,
    WarehouseTable,
)
from tallyhouse.settings import LoadSettings
from tallyhouse.sinks.store import Table

_LOG_COLUMNS = {
    "table_name": "string",
    BATCH_ID: "bigint",
    "n_rows": "bigint",
    "bad_rows": "bigint",
    "inserted": "boolean",
}


class Load:
    """A resumable warehouse load, numbered from 1 since the last reset. Defaults to the latest."""

    def __init__(self, warehouse: Warehouse, number: int | None = None):
        if "loads" not in warehouse.notes:
            raise FileNotFoundError(f"no load was ever started in {warehouse.root}")
        self.warehouse = warehouse
        self.number = number or len(warehouse.notes["loads"])
        # Row counts per parent key. A resumed load recomputes them from staged rows if needed.
        self._per_parent: dict[WarehouseTable, KeyCounts] = {}

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        settings: LoadSettings,
        prepare_inputs: Callable[[], TableInputs],
    ) -> "Load":
        """Resume the load matching ``settings.load_id``, or start one from ``prepare_inputs``.

        The inputs are read more than once and must not change until this method returns.
        """
        warehouse = Warehouse(spark, settings.target, with_draft=True)
        existing_ids = [state["load_id"] for state in warehouse.notes.get("loads", [])]
        if settings.load_id is not None and settings.load_id in existing_ids:
            load = cls(warehouse, existing_ids.index(settings.load_id) + 1)
            load._require_same(settings)
            return load
        if settings.append and existing_ids and not cls(warehouse).is_finished:
            raise RuntimeError(
                f"finish the load that stopped in {settings.target} first"
            )
        inputs = prepare_inputs()
        with warehouse.transaction():
            if not settings.append:
                warehouse.reset(*TABLES)
            state = {
                "load_id": settings.load_id,
                **settings.decisive(),
                "installments": settings.installments,
                "tables": [table.name for table in inputs],
                "next_row": {table.name: 1 for table in inputs},
            }
            warehouse.notes.setdefault("loads", []).append(state)
            load = cls(warehouse)
            run_in_parallel(
                spark, lambda table: load._store_offer(table, inputs[table]), inputs
            )
        return load

    @property
    def tables(self) -> list[WarehouseTable]:
        """The target tables of this load in dependency order, parents first."""
        return [table for table in TABLES if table.name in self._state["tables"]]

    @property
    def is_finished(self) -> bool:
        """Whether every input row has been loaded or rejected."""
        return not self._state["next_row"]

    def steps(self) -> Iterator[WarehouseTable]:
        """Run the remaining steps, yielding the target table after each commit."""
        pending = [
            table for table in self.tables if table.name in self._state["next_row"]
        ]
        staged_dfs = [self.warehouse.read(self._offer(table)) for table in pending]
        numberings = dict(zip(pending, build_numberings(staged_dfs), strict=True))

        def validate_chunk(table: WarehouseTable) -> LoadResult:
            row_range = self._next_rows(table, numberings[table])
            batch_size = self._state["batch_size"]
            chunk_df = numberings[table].rows(row_range.start, row_range.stop - 1)
            return self.warehouse.judge(
                table, chunk_df, batch_size, row_range, self._per_parent.get(table)
            )

        # Tables without a parent have no dependencies, so validate them up front in parallel.
        root_tables = [table for table in pending if table.parent is None]
        root_results = dict(
            zip(
                root_tables,
                run_in_parallel(self.warehouse.spark, validate_chunk, root_tables),
                strict=True,
            )
        )
        for table in pending:
            while table.name in self._state["next_row"]:
                self._publish(
                    table,
                    numberings[table],
                    root_results.pop(table, None) or validate_chunk(table),
                )
                yield table

    def finish(self) -> "Load":
        """Run all remaining steps."""
        for _ in self.steps():
            pass
        return self

    def retry_by_row(self) -> None:
        """Retry rejected rows in single-row batches. Rows that still fail stay in quarantine."""
        if not self.is_finished:
            raise RuntimeError("rows can be retried only once the load is finished")
        for table in self.tables:
            rejected_df = self.rejected(table).drop(BATCH_ID, REASON)
            if rejected_df.isEmpty():
                continue
            result = self.warehouse.judge(table, rejected_df, batch_size=1)
            still_rejected_df = assign_batches(
                result.rejected, self._state["batch_size"]
            )
            with self.warehouse.transaction():
                overwrite_quarantine = partial(
                    self.warehouse.replace, self._quarantine(table), still_rejected_df
                )
                self._write(table, result, overwrite_quarantine)

    def offered(self, table: WarehouseTable) -> DataFrame:
        """Return the staged input rows for a table."""
        return self.warehouse.read(self._offer(table)).drop(POSITION)

    def rejected(self, table: WarehouseTable) -> DataFrame:
        """Return a table's rejected rows with their ``row_no``, ``batch_id`` and ``reason``."""
        return self.warehouse.read(self._quarantine(table))

    def batch_log(self) -> DataFrame:
        """Return each processed batch with its table, size, invalid row count and outcome."""
        return self.warehouse.read(self._log)

    def report(self) -> DataFrame:
        """Return counts of input and loaded rows and inserted and failed batches, with a total."""
        return build_load_report(self.batch_log(), self._state["tables"])

    def _require_same(self, settings: LoadSettings) -> None:
        for name, value in settings.decisive().items():
            if (stored_value := self._state.get(name, value)) != value:
                raise ValueError(
                    f"the load {settings.load_id!r} has {name} {stored_value}, not {value}"
                )

    def _next_rows(self, table: WarehouseTable, numbering: Numbering) -> range:
        batch_size = self._state["batch_size"]
        num_chunks = self._state["installments"] if table is DEATHS else 1
        start_row = self._state["next_row"][table.name]
        chunk_size = batch_size * math.ceil(numbering.count / (batch_size * num_chunks))
        return range(start_row, min(start_row + chunk_size, numbering.count + 1))

    def _publish(
        self, table: WarehouseTable, numbering: Numbering, result: LoadResult
    ) -> None:
        next_row = self._next_rows(table, numbering).stop
        log = result.log.withColumn("table_name", F.lit(table.name))
        writes = [partial(self.warehouse.append, self._log, log)]
        if result.rows_rejected:
            writes.append(
                partial(self.warehouse.append, self._quarantine(table), result.rejected)
            )
        with self.warehouse.transaction():
            self._write(table, result, *writes)
            self._state["next_row"][table.name] = next_row
            if next_row > numbering.count:
                del self._state["next_row"][table.name]
            if self.is_finished:
                self.warehouse.release()

    def _write(
        self,
        table: WarehouseTable,
        result: LoadResult,
        *extra_writes: Callable[[], None],
    ) -> None:
        writes = [partial(self.warehouse.accept, table, result), *extra_writes]
        run_in_parallel(self.warehouse.spark, call, writes)

    def _store_offer(self, table: WarehouseTable, df: DataFrame) -> None:
        if table is DEATHS:
            # Count before sorting, while a municipality's rows are still co-located and partial
            # aggregation reduces them to one row.
            self._per_parent[table] = count_keys(df, [table.parent.key])
        estimated_rows = estimate_sort_rows(table, df, self._per_parent.get(table))
        self.warehouse.replace(
            self._offer(table), with_positions(df, table.load_order, estimated_rows)
        )

    @property
    def _state(self) -> dict:
        return self.warehouse.notes["loads"][self.number - 1]

    @property
    def _log(self) -> Table:
        return Table(f"load_{self.number}/batch_log", _LOG_COLUMNS)

    def _offer(self, table: WarehouseTable) -> Table:
        columns = {**table.offered_columns, POSITION: "bigint"}
        return Table(f"load_{self.number}/offered_{table.name}", columns)

    def _quarantine(self, table: WarehouseTable) -> Table:
        columns = {
            **table.offered_columns,
            ROW_NO: "bigint",
            BATCH_ID: "bigint",
            REASON: "string",
        }
        return Table(f"load_{self.number}/rejected_{table.name}", columns)


def start_from_feeds(
    national_df: DataFrame | None, municipal_df: DataFrame, settings: LoadSettings
) -> Load:
    """Start or resume a load from the national and municipal feeds."""
    prepare_inputs = partial(offers_from_feeds, national_df, municipal_df, settings)
    return Load.start(municipal_df.sparkSession, settings, prepare_inputs)


def load_warehouse(
    national_df: DataFrame | None, municipal_df: DataFrame, settings: LoadSettings
) -> Load:
    """Clean the feeds, build the tables and load them in dependency order."""
    return start_from_feeds(national_df, municipal_df, settings).finish()
