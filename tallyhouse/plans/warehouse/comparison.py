"""Diff the tables of two warehouses by natural key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import first_matching_condition
from tallyhouse.operators.spreading import repartition_by_keys
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.warehouse.inspection import per_table
from tallyhouse.plans.warehouse.tables import TABLES, Warehouse, WarehouseTable
from tallyhouse.sinks.store import TableStore, Table


def compare_warehouses(old: Warehouse, new: Warehouse, store: TableStore) -> DataFrame:
    """Return the keys whose rows differ and write their old and new values to ``<table>_changes``.

    Surrogate keys are ignored. Facts with duplicate keys are compared as multisets of values.
    """
    diffs = {table: find_changed_keys(table, old, new) for table in TABLES}
    change_tables = {
        table: Table.like(df, f"{table.name}_changes") for table, df in diffs.items()
    }
    with store.transaction():
        run_in_parallel(
            store.spark, lambda t: store.replace(change_tables[t], diffs[t]), TABLES
        )
    return per_table(
        lambda table: _summarise_changes(table, store.read(change_tables[table]))
    )


def find_changed_keys(
    table: WarehouseTable, old: Warehouse, new: Warehouse
) -> DataFrame:
    """Return each changed natural key with sorted arrays of its ``old`` and ``new`` values.

    A load stores each key at most once per department, which bounds the array size.
    """
    old_df = old.read(table).select(
        *table.offered_columns, F.lit(False).alias("_is_new")
    )
    new_df = new.read(table).select(
        *table.offered_columns, F.lit(True).alias("_is_new")
    )
    # Repartition before aggregating to reduce shuffle size: flat rows are smaller than arrays,
    # and a municipality's daily rows compress well when co-located.
    row_count = old.rows_stored(table) + new.rows_stored(table)
    combined_df = repartition_by_keys(
        old_df.unionByName(new_df), table.natural_key[:1], row_count
    )
    values = F.struct(*_value_columns(table))
    is_new = F.col("_is_new")
    values_by_version = {"old": F.when(~is_new, values), "new": F.when(is_new, values)}
    return (
        combined_df.groupBy(*table.natural_key)
        .agg(
            *(
                F.sort_array(F.collect_list(expr)).alias(version)
                for version, expr in values_by_version.items()
            )
        )
        .filter(F.col("old") != F.col("new"))
    )


def _summarise_changes(table: WarehouseTable, diff_df: DataFrame) -> DataFrame:
    def has_changed(name: str) -> Column:
        return F.sort_array(F.col("old")[name]) != F.sort_array(F.col("new")[name])

    old_count, new_count = (
        F.size(version).cast("bigint") for version in ("old", "new")
    )
    change_type = first_matching_condition(
        added=old_count == 0, removed=new_count == 0, changed=F.lit(True)
    )
    changed_columns = (
        F.when(has_changed(name), name) for name in sorted(_value_columns(table))
    )
    return diff_df.select(
        F.concat_ws("/", *table.natural_key).alias("row_key"),
        change_type.alias("change"),
        old_count.alias("old_rows"),
        new_count.alias("new_rows"),
        F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


def _value_columns(table: WarehouseTable) -> list[str]:
    return [name for name in table.offered_columns if name not in table.natural_key]
