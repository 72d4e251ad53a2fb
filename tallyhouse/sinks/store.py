"""Parquet tables under one root directory, with atomic multi-table commits.

Every write goes to a new subdirectory. A small JSON manifest lists the directories that make up
each table, and a change is committed once the next manifest is written. A job that fails midway
therefore leaves the previous version readable, and nothing is ever overwritten or deleted. A store
supports only one writer at a time.
"""

import copy
import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import Folder
from tallyhouse.functions.constants import quoted
from tallyhouse.session import small_scans


@dataclass(frozen=True)
class Partitioning:
    """A table's partition spec. Each partition can be read and replaced independently."""

    name: str
    expression: str
    """A SQL expression over the table's columns that evaluates to a non-null integer."""

    def values_in(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.selectExpr(self.expression).distinct().collect()}


def partition_by_year(date_column: str) -> Partitioning:
    """Partition by the year of a date or timestamp column, e.g. ``year=2021``."""
    return Partitioning("year", f"year({date_column})")


def partition_by_month(date_column: str) -> Partitioning:
    """Partition by the month of a date or timestamp column, e.g. ``month=202103``."""
    return Partitioning("month", f"year({date_column}) * 100 + month({date_column})")


@dataclass(frozen=True, eq=False)
class Table:
    """The name and declared schema of a stored table."""

    name: str
    columns: Mapping[str, str]
    partitioning: Partitioning | None = None

    @staticmethod
    def like(df: DataFrame, name: str) -> "Table":
        """Create a table definition with the same schema as ``df``."""
        return Table(name, dict(df.dtypes))

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` by name and cast them to their declared types."""
        dtypes = {quoted(name): dtype for name, dtype in self.columns.items()}
        return df.selectExpr(
            *(f"cast({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items())
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        """Reconcile rows from multiple writes. The base implementation keeps every row."""
        return df


class TableStore:
    """The tables under ``root``. Changes in a ``transaction`` become visible to others on commit.

    Between ``reset`` and ``release``, they are visible only to readers that pass ``with_draft``.
    """

    def __init__(self, spark: SparkSession, root: str, with_draft: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._manifest = {"version": 0, "tables": {}, "notes": {}}
        self._in_transaction = False
        if manifest_names := self._manifests.names():
            self._manifest = self._load(manifest_names[-1])
        if "draft_of" in self._manifest and not with_draft:
            self._manifest = self._load(
                _format_manifest_name(self._manifest["draft_of"])
            )

    @property
    def notes(self) -> dict[str, Any]:
        """Job-defined JSON metadata, such as progress, that is committed with the tables."""
        return self._manifest["notes"]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically, or roll them back if it raises."""
        previous_manifest = copy.deepcopy(self._manifest)
        self._in_transaction = True
        try:
            yield
            self._manifest["version"] += 1
            name = _format_manifest_name(self._manifest["version"])
            self._manifests.create_text(name, json.dumps(self._manifest, indent=1))
        except BaseException:
            self._manifest = previous_manifest
            raise
        finally:
            self._in_transaction = False

    def tables(self) -> dict[str, Table]:
        """Return the table definitions by name, for reading tables declared by another job."""
        entries = self._manifest["tables"]
        return {name: Table(name, entry["columns"]) for name, entry in entries.items()}

    def superseded_paths(self) -> list[str]:
        """List paths used only by older versions, safe to delete once those have no readers."""
        manifests = [
            *map(self._load, self._manifests.names()[: self._manifest["version"]])
        ]
        published = [
            m for m in manifests if m["version"] == self._manifest.get("draft_of")
        ]
        in_use = map(_get_manifest_folders, [self._manifest, *published])
        unused = set().union(*map(_get_manifest_folders, manifests)).difference(*in_use)
        return [f"{self.root}/{folder}" for folder in sorted(unused)]

    def paths(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the data directories of a table, optionally limited to the given partitions."""
        folders = self._folders(table)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return [f"{self.root}/{folder}" for folder in folders]

    def partitions(self, table: Table) -> set[int]:
        """Return a table's non-empty partitions, or an empty set if it is unpartitioned."""
        return (
            set(map(_parse_partition_value, self._folders(table)))
            if table.partitioning
            else set()
        )

    def layers(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[list[str]]:
        """Return the table's ``paths`` grouped by partition, in append order."""
        paths_by_partition = defaultdict(list)
        for path in self.paths(table, partitions):
            paths_by_partition[
                _parse_partition_value(path) if table.partitioning else None
            ].append(path)
        return list(paths_by_partition.values())

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table or the given partitions of it. A table that was never written is empty."""
        path_groups = self.layers(table, partitions)
        dfs = []
        if single_write_paths := [paths[0] for paths in path_groups if len(paths) == 1]:
            dfs.append(self._scan(table, single_write_paths))
        if multi_write_paths := [
            path for paths in path_groups if len(paths) > 1 for path in paths
        ]:
            dfs.append(table.resolve(self._scan(table, multi_write_paths)))
        if dfs:
            return reduce(DataFrame.union, dfs)
        null_df = self.spark.range(1).withColumns(
            dict.fromkeys(table.columns, F.lit(None))
        )
        return table.conform(null_df).limit(0)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        self._assign(table, self._folders(table) + self._write(table, df))

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Replace the whole table, or only the given partitions, with ``df``."""
        folders = self._write(table, df)
        if partitions is not None:
            folders += [
                f
                for f in self._folders(table)
                if _parse_partition_value(f) not in partitions
            ]
        self._assign(table, folders)

    def compact(self, table: Table, paths: Collection[str]) -> None:
        """Compact the given paths of a table into one directory per partition."""
        other_folders = [
            folder
            for folder in self._folders(table)
            if f"{self.root}/{folder}" not in paths
        ]
        self._assign(
            table,
            other_folders + self._write(table, table.resolve(self._scan(table, paths))),
        )

    def reset(self, *tables: Table) -> None:
        """Start a draft with no ``notes`` and only the given tables, all empty.

        Readers continue to see the previous version, if any, until ``release``.
        """
        if self._manifest["version"]:
            self._manifest.setdefault("draft_of", self._manifest["version"])
        self._manifest.update(tables={}, notes={})
        for table in tables:
            self._assign(table, [])

    def release(self) -> None:
        """Publish the current draft, if any, as the version that readers see."""
        self._manifest.pop("draft_of", None)

    def _load(self, name: str) -> dict:
        return json.loads(self._manifests.read_text(name))

    def _scan(self, table: Table, paths: Collection[str]) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _folders(self, table: Table) -> list[str]:
        return self._manifest["tables"].get(table.name, {}).get("folders", [])

    def _assign(self, table: Table, folders: list[str]) -> None:
        if not self._in_transaction:
            raise RuntimeError(
                f"a change of {table.name} outside a transaction would be lost"
            )
        self._manifest["tables"][table.name] = {
            "columns": dict(table.columns),
            "folders": folders,
        }

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        folder = _generate_folder_path(table)
        path = f"{self.root}/{folder}"
        conformed_df = table.conform(df)
        if table.partitioning is None:
            conformed_df.write.parquet(path)
            return [folder]
        name = table.partitioning.name
        expression = table.partitioning.expression
        # Each task sorts all its rows by partition, and rows are far larger in memory than on disk.
        with small_scans(self.spark):
            conformed_df.withColumn(name, F.expr(expression)).write.partitionBy(
                name
            ).parquet(path)
        return [
            f"{folder}/{partition}" for partition in Folder(self.spark, path).names()
        ]


def refresh_table(df: DataFrame, target: str, table: Table) -> DataFrame:
    """Replace one table under ``target`` with ``df`` and return the stored table."""
    store = TableStore(df.sparkSession, target)
    with store.transaction():
        store.replace(table, df)
    return store.read(table)


def quarantine(df: DataFrame, target: str, name: str) -> DataFrame:
    """Write all columns of ``df`` to a quarantine table under ``target`` and read it back."""
    return refresh_table(df, target, Table.like(df, name))


def _get_manifest_folders(manifest: dict) -> set[str]:
    return {
        folder for entry in manifest["tables"].values() for folder in entry["folders"]
    }


def _format_manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _generate_folder_path(table: Table) -> str:
    return f"{table.name}/{uuid.uuid4().hex}"


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
