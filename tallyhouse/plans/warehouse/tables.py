"""Schemas, constraints and storage for the four warehouse tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import INT_MAX, INT_MIN
from tallyhouse.functions.names import MAX_NAME_LENGTH
from tallyhouse.functions.rates import EXACT_DECIMAL_TYPE
from tallyhouse.operators.batches import (
    ACCEPTED_NO,
    Constraints,
    LoadResult,
    atomic_batches,
)
from tallyhouse.operators.joins import KeyCounts, Measured
from tallyhouse.sinks.store import TableStore, Table, partition_by_month


@dataclass(frozen=True, eq=False, kw_only=True)
class WarehouseTable(Table):
    """A table whose first column is its primary key and whose columns are all NOT NULL."""

    load_order: Sequence[str]
    has_generated_key: bool = False
    parent: "WarehouseTable | None" = None
    """The table referenced by the foreign key, which is named after that table's primary key."""
    sums: Sequence[str] = ()
    """Columns whose input values are sums and may overflow 64 bits."""

    @property
    def key(self) -> str:
        """The primary key column."""
        return next(iter(self.columns))

    @property
    def natural_key(self) -> list[str]:
        """The natural key columns (code, date or both), excluding any surrogate key."""
        if not self.has_generated_key:
            return [self.key]
        return [self.parent.key, "fecha"] if self.parent else ["fecha"]

    @property
    def offered_columns(self) -> dict[str, str]:
        """The input schema of a load. Integer types stay widened until they are range-checked."""
        return {
            name: (
                EXACT_DECIMAL_TYPE
                if name in self.sums
                else "bigint" if dtype == "int" else dtype
            )
            for name, dtype in self.columns.items()
            if not (self.has_generated_key and name == self.key)
        }

    def constraints(
        self, stored_keys: Measured | None = None, parent_keys: Measured | None = None
    ) -> Constraints:
        """Build the table's constraints from its existing keys and those of its parent."""
        return Constraints(
            not_null=list(self.offered_columns),
            max_lengths=dict.fromkeys(self._columns_of("string"), MAX_NAME_LENGTH),
            int_columns=self._columns_of("int"),
            key=None if self.has_generated_key else self.key,
            stored_keys=stored_keys,
            parent_keys=parent_keys,
        )

    def sql_definition(
        self, generated_key_type: str = "BIGINT", check_sizes: bool = False
    ) -> str:
        """Return the DDL that follows ``CREATE TABLE``: name, columns and constraints.

        ``check_sizes`` adds CHECK constraints for databases that do not enforce type sizes.
        """
        int_columns = self._columns_of("int")
        string_columns = self._columns_of("string")
        sql_types = {name: dtype.upper() for name, dtype in self.columns.items()}
        sql_types |= dict.fromkeys(string_columns, f"VARCHAR({MAX_NAME_LENGTH})")
        if self.has_generated_key:
            sql_types[self.key] = generated_key_type
        clauses = [
            f"{name} {sql_type} NOT NULL" for name, sql_type in sql_types.items()
        ]
        clauses.append(f"PRIMARY KEY ({self.key})")
        if parent := self.parent:
            clauses.append(
                f"FOREIGN KEY ({parent.key}) REFERENCES {parent.name} ({parent.key})"
            )
        if check_sizes:
            clauses += [
                f"CHECK ({name} BETWEEN {INT_MIN} AND {INT_MAX})"
                for name in int_columns
            ]
            clauses += [
                f"CHECK (SUBSTR({name}, {MAX_NAME_LENGTH + 1}) = '')"
                for name in string_columns
            ]
        return f"{self.name} ({', '.join(clauses)})"

    def _columns_of(self, dtype: str) -> list[str]:
        return [name for name in self.columns if self.columns[name] == dtype]


DEPARTMENTS = WarehouseTable(
    "departamento",
    {"codigo_departamento": "int", "nombre_departamento": "string"},
    load_order=("codigo_departamento", "nombre_departamento"),
)
MUNICIPALITIES = WarehouseTable(
    "municipio",
    {
        "codigo_municipio": "int",
        "nombre_municipio": "string",
        "codigo_departamento": "int",
        "poblacion": "int",
    },
    load_order=(
        "codigo_municipio",
        "nombre_municipio",
        "codigo_departamento",
        "poblacion",
    ),
    parent=DEPARTMENTS,
)
DEATHS = WarehouseTable(
    "muertes_municipio",
    {
        "id_muertes_municipio": "bigint",
        "codigo_municipio": "int",
        "fecha": "date",
        "muertes": "int",
    },
    partition_by_month("fecha"),
    load_order=("fecha", "codigo_municipio", "muertes"),
    has_generated_key=True,
    parent=MUNICIPALITIES,
)
SUMMARY = WarehouseTable(
    "general_data_by_fecha",
    {
        "id_general_data_by_fecha": "bigint",
        "fecha": "date",
        "casos_nuevos": "int",
        "casos_acumulados": "int",
        "muertes_nuevas": "int",
        "muertes_acumuladas": "int",
        "muertes_capital": "int",
        "muertes_interior": "int",
    },
    load_order=("fecha",),
    has_generated_key=True,
    sums=("muertes_capital", "muertes_interior"),
)

# Dependency order: parent tables come before their children.
TABLES = (DEPARTMENTS, MUNICIPALITIES, DEATHS, SUMMARY)

TableInputs = dict[WarehouseTable, DataFrame]


class Warehouse(TableStore):
    """Store for the four tables. Rows are never deleted, so the row count is the highest ID."""

    def rows_stored(self, table: WarehouseTable) -> int:
        """Return the table's row count."""
        return self.notes.get("rows_stored", {}).get(table.name, 0)

    def count_added_rows(self, table: WarehouseTable, row_count: int) -> None:
        """Increment the table's recorded row count within the transaction that adds the rows."""
        self.notes.setdefault("rows_stored", {})[table.name] = (
            self.rows_stored(table) + row_count
        )

    def keys(self, table: WarehouseTable) -> Measured:
        """Return the table's existing primary keys and their count."""
        keys_df = self.read(table).select(F.col(table.key).cast("bigint"))
        return Measured(keys_df, self.rows_stored(table))

    def judge(
        self,
        table: WarehouseTable,
        numbered_df: DataFrame,
        batch_size: int,
        row_range: range | None = None,
        parent_key_counts: KeyCounts | None = None,
    ) -> LoadResult:
        """Validate input rows in batches against the table's current state without loading them."""
        constraints = table.constraints(
            stored_keys=self.keys(table) if self.rows_stored(table) else None,
            parent_keys=self.keys(table.parent) if table.parent else None,
        )
        return atomic_batches(
            numbered_df, constraints, batch_size, row_range, parent_key_counts
        )

    def accept(self, table: WarehouseTable, result: LoadResult) -> None:
        """Append the accepted rows. Surrogate keys continue from the highest stored ID."""
        if not result.rows_accepted:
            return
        accepted_df = result.accepted
        if table.has_generated_key:
            accepted_df = accepted_df.withColumn(
                table.key, F.col(ACCEPTED_NO) + self.rows_stored(table)
            )
        self.append(table, accepted_df)
        self.count_added_rows(table, result.rows_accepted)
