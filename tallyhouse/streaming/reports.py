"""Streaming load and aggregation of death reports. The register is read once, at startup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.cells import is_valid_count
from tallyhouse.functions.conditions import first_matching_condition
from tallyhouse.functions.constants import is_in_dates
from tallyhouse.functions.rates import sum_by_region
from tallyhouse.operators.constraints import check_foreign_key, check_not_null
from tallyhouse.operators.filters import split_by_predicate
from tallyhouse.plans.register.records import (
    CODE,
    get_current_departments,
    get_registered_codes,
)
from tallyhouse.plans.reports.counts import CODE_DATE_KEY, DEATH_COUNTS, is_usable
from tallyhouse.scratch import checkpoint
from tallyhouse.sinks.merge import merge_into
from tallyhouse.sinks.store import TableStore, Table, partition_by_month
from tallyhouse.streaming.sink import stream_to_store

_ARRIVAL_PARTITIONING = partition_by_month("received_at")
_REPORT_COLUMNS = {
    "report_id": "bigint",
    "received_at": "timestamp_ntz",
    CODE: "bigint",
    "fecha": "date",
}

LOADED_REPORTS = Table(
    "loaded_reports", {**_REPORT_COLUMNS, "muertes": "int"}, _ARRIVAL_PARTITIONING
)
REJECTED_REPORTS = Table(
    "refused_reports",
    {**_REPORT_COLUMNS, "muertes": "bigint", "outcome": "string"},
    _ARRIVAL_PARTITIONING,
)
REGIONAL_TOTALS = Table(
    "regional_totals",
    {
        "fecha": "date",
        "muertes_capital": "bigint",
        "muertes_interior": "bigint",
        "n_municipalities": "bigint",
    },
)


def validate_and_load_reports(
    reports: DataFrame,
    records: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each report once: to the fact table, or to quarantine if it violates a constraint."""
    registered_codes = get_registered_codes(records)

    def process_batch(batch_df: DataFrame) -> None:
        null_checked_df = check_not_null(
            _filter_new_reports(batch_df, store), [*CODE_DATE_KEY, "muertes"]
        )
        outcome = first_matching_condition(
            null_value=F.col("has_null"),
            bad_count=~is_valid_count(F.col("muertes")),
            no_parent=F.col("no_parent"),
        )
        classified_df = checkpoint(
            check_foreign_key(null_checked_df, registered_codes).withColumn(
                "outcome", outcome
            )
        )
        valid_df, rejected_df = split_by_predicate(
            classified_df, F.col("outcome").isNull()
        )
        store.append(LOADED_REPORTS, valid_df)
        store.append(REJECTED_REPORTS, rejected_df)

    return stream_to_store(reports, store, process_batch, interval)


def summarize_load_outcomes(store: TableStore) -> DataFrame:
    """Count stored reports by arrival date and outcome, summing deaths for loaded reports only."""
    loaded_df = store.read(LOADED_REPORTS).withColumn("outcome", F.lit("loaded"))
    rejected_df = store.read(REJECTED_REPORTS).drop("muertes")
    return (
        loaded_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(F.col("received_at").cast("date").alias("received_date"), "outcome")
        .agg(F.count("*").alias("n_reports"), F.sum("muertes").alias("muertes"))
    )


def maintain_regional_totals(
    reports: DataFrame,
    records: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily death totals for the capital and interior, upserting revised counts.

    Counts for unregistered codes are also stored. Once those codes are in the register, their
    counts are included in the totals of any date that is recomputed.
    """
    departments = get_current_departments(records)

    def process_batch(batch_df: DataFrame) -> None:
        merge_into(store, DEATH_COUNTS, batch_df)
        affected_dates_df = batch_df.selectExpr(
            "fecha", DEATH_COUNTS.partitioning.expression
        ).distinct()
        month_by_date = dict(affected_dates_df.collect())
        is_affected = is_in_dates("fecha", month_by_date)
        recomputed_df = (
            store.read(DEATH_COUNTS, set(month_by_date.values()))
            .filter(is_affected)
            .join(departments.hinted(), CODE)
            .groupBy("fecha")
            .agg(*sum_by_region("muertes"), F.count("*").alias("n_municipalities"))
        )
        unchanged_df = store.read(REGIONAL_TOTALS).filter(~is_affected)
        store.replace(REGIONAL_TOTALS, unchanged_df.unionByName(recomputed_df))

    return stream_to_store(reports.filter(is_usable()), store, process_batch, interval)


def _filter_new_reports(reports: DataFrame, store: TableStore) -> DataFrame:
    """Deduplicate reports and drop those that are already stored.

    A duplicate has the same arrival time as its original, so only matching partitions are read.
    """
    months = _ARRIVAL_PARTITIONING.values_in(reports)
    min_id, max_id = reports.agg(F.min("report_id"), F.max("report_id")).first()
    loaded_ids, rejected_ids = (
        store.read(table, months).select("report_id")
        for table in (LOADED_REPORTS, REJECTED_REPORTS)
    )
    stored_ids = loaded_ids.union(rejected_ids).filter(
        F.col("report_id").between(min_id, max_id)
    )
    return reports.distinct().join(stored_ids, "report_id", "left_anti")
