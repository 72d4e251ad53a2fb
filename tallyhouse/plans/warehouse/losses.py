"""Trace a load's rejected rows to their root causes to help prioritise fixes.

A failed batch is attributed to its first invalid row. If that row's only violation is a missing
parent, the batch inherits the root cause of the first batch that contained the parent. One
misspelt department can therefore account for rejected municipalities and their facts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.batches import BATCH_ID, REASON
from tallyhouse.operators.joins import lookup, measure
from tallyhouse.operators.ordering import ROW_NO
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.municipal.cleaning import daily_deaths
from tallyhouse.plans.warehouse.inspection import code_and_day, per_table
from tallyhouse.plans.warehouse.load import Load
from tallyhouse.plans.warehouse.tables import (
    DEATHS,
    DEPARTMENTS,
    MUNICIPALITIES,
    SUMMARY,
    TABLES,
    WarehouseTable,
)
from tallyhouse.scratch import checkpoint

_LOSS_COLUMNS = {
    DEPARTMENTS: "departments_lost",
    MUNICIPALITIES: "municipalities_lost",
    DEATHS: "facts_lost",
    SUMMARY: "summary_days_lost",
}


def trace_losses(load: Load, lines: DataFrame, days: Column) -> DataFrame:
    """Return one row per root cause, with its source line and rejected batch and row counts.

    ``lines`` is the ``clean_lines`` output used for the load, and ``days`` holds its daily values.
    """
    failed_batches = run_in_parallel(
        load.warehouse.spark, lambda t: _find_failed_batches(load, t), TABLES
    )
    failed_batches = dict(zip(TABLES, failed_batches, strict=True))
    batch_causes = {}
    for table in TABLES:
        cause = F.struct(F.lit(table.name).alias("table_name"), ROW_NO)
        batches = failed_batches[table]
        if parent := table.parent:
            parent_causes = _map_codes_to_causes(load, parent, batch_causes[parent])
            batches = lookup(batches, parent_causes, [parent.key], "left")
            cause = F.when(F.col(REASON) == "no_parent", F.col("cause")).otherwise(
                cause
            )
        batch_causes[table] = batches.select(
            BATCH_ID, _LOSS_COLUMNS[table], cause.alias("cause")
        )

    losses = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        batch_causes.values(),
    )
    loss_counts = losses.groupBy("cause.table_name", f"cause.{ROW_NO}").agg(
        F.count("*").alias("batches_lost"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _LOSS_COLUMNS.values()),
    )
    root_causes = per_table(
        lambda table: _find_root_causes(table, failed_batches[table], lines, days)
    )
    return root_causes.join(loss_counts, ["table_name", ROW_NO])


def _find_failed_batches(load: Load, table: WarehouseTable) -> DataFrame:
    """Return the first invalid row of each failed batch, with the batch's row count."""
    rejected_df = load.rejected(table)
    invalid_row_no = F.when(F.col(REASON) != "batch_mate", F.col(ROW_NO))
    first_invalid_values = (
        F.min_by(name, invalid_row_no).alias(name)
        for name in rejected_df.columns
        if name != BATCH_ID
    )
    return checkpoint(
        rejected_df.groupBy(BATCH_ID).agg(
            F.count("*").alias(_LOSS_COLUMNS[table]), *first_invalid_values
        )
    )


def _map_codes_to_causes(
    load: Load, dimension: WarehouseTable, batch_causes: DataFrame
) -> DataFrame:
    # If a key was not loaded, all of its rows are in the quarantine table.
    first_batches = (
        load.rejected(dimension)
        .groupBy(dimension.key)
        .agg(F.min(BATCH_ID).alias(BATCH_ID))
    )
    return first_batches.join(batch_causes, BATCH_ID).select(dimension.key, "cause")


def _find_root_causes(
    table: WarehouseTable, batches: DataFrame, lines: DataFrame, days: Column
) -> DataFrame:
    """Return the root-cause rows, each with the first source line matching all of its values."""
    root_causes = batches.filter(F.col(REASON) != "no_parent")
    join_keys = list(table.offered_columns)
    if table is SUMMARY:
        root_causes = root_causes.withColumn("line_no", F.lit(None).cast("bigint"))
    else:
        code_column = table.natural_key[0]
        failed_codes = measure(root_causes.select(code_column).distinct())
        column_mapping = {
            "departamento": "nombre_departamento",
            "municipio": "nombre_municipio",
        }
        source_df = lookup(
            lines, failed_codes, [code_column], "left_semi"
        ).withColumnsRenamed(column_mapping)
        if table is DEATHS:
            source_df = daily_deaths(source_df, days)
        first_lines = source_df.groupBy(*join_keys).agg(
            F.min("line_no").alias("line_no")
        )
        root_causes = root_causes.join(first_lines, join_keys, "left")
    return root_causes.select(ROW_NO, *code_and_day(table), REASON, "line_no")
