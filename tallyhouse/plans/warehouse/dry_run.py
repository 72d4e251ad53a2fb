"""Simulate a load into an empty warehouse to compare rejected rows across batch sizes."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.batches import (
    REASON,
    TOTAL,
    assign_batches,
    is_batch_valid,
    batch_log,
    find_violations,
    build_load_report,
)
from tallyhouse.operators.joins import Measured, measure
from tallyhouse.operators.ordering import Numbering
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.warehouse.star import number_in_load_order
from tallyhouse.plans.warehouse.tables import TableInputs, WarehouseTable


def dry_run(
    spark: SparkSession, inputs: TableInputs, batch_sizes: Sequence[int]
) -> DataFrame:
    """Return a load report per ``batch_size`` and table. Rows are sorted once for all sizes."""
    numberings = number_in_load_order(spark, inputs)
    reports = run_in_parallel(
        spark, lambda size: _build_report(numberings, size), batch_sizes
    )
    return reduce(DataFrame.unionByName, reports).filter(F.col("table_name") != TOTAL)


def _build_report(
    numberings: Mapping[WarehouseTable, Numbering], batch_size: int
) -> DataFrame:
    loaded_keys: dict[WarehouseTable, Measured] = {}
    logs = []
    for table, numbering in numberings.items():
        constraints = table.constraints(parent_keys=loaded_keys.get(table.parent))
        validated_df = find_violations(
            assign_batches(numbering.rows(), batch_size), constraints
        )
        log = batch_log(validated_df, numbering.count, batch_size)
        logs.append(log.withColumn("table_name", F.lit(table.name)))
        if not table.has_generated_key:
            flagged_df = validated_df.withColumn(
                "loaded", is_batch_valid(F.col(REASON))
            )
            loaded_keys[table] = measure(flagged_df.filter("loaded").select(table.key))
    report = build_load_report(
        reduce(DataFrame.unionByName, logs), [table.name for table in numberings]
    )
    return report.select(F.lit(batch_size).alias("batch_size"), "*")
