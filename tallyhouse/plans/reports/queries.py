"""Queries over ``death_reports``. Writes go to a scratch folder unless a target is given."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_starts
from tallyhouse.plans.reports import counts, timeliness
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources.tables import read_table, split_by_arrival


def check_death_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source reports that violate a fact table constraint."""
    return counts.check_reports(
        _read_reports(spark, data_dir), _read_records(spark, data_dir)
    )


def upsert_death_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the earlier and then the later reports into the counts table, and return it."""
    store = TableStore(spark, target or create_scratch_folder(spark))
    for batch in split_by_arrival(_read_reports(spark, data_dir), "received_at"):
        counts.upsert_reports(batch, store)
    return store.read(counts.DEATH_COUNTS).drop("received_at")


def reports_with_record_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich reports with their municipality's department and population as of arrival time."""
    return counts.join_effective_records(
        _read_reports(spark, data_dir), _read_records(spark, data_dir)
    )


def death_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily municipal counts far above the prior 28-day mean (possible outbreaks or typos)."""
    return counts.detect_spikes(_read_reports(spark, data_dir))


def deaths_as_known(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2020-12",
    last_month: str = "2022-04",
) -> DataFrame:
    """Compute monthly totals as of the start of each month to show the effect of late reports."""
    cutoffs = month_starts(first_month, last_month)
    return timeliness.compute_totals_as_of(_read_reports(spark, data_dir), cutoffs)


def approx_reporting_coverage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate reporting municipalities per day, week, month and year from daily HLL sketches."""
    store = TableStore(spark, target or create_scratch_folder(spark))
    timeliness.update_daily_sketches(_read_reports(spark, data_dir), store)
    return timeliness.estimate_reporting_coverage(store.read(timeliness.DAILY_SKETCHES))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 first-report delay per department and month."""
    return timeliness.compute_delay_quantiles(
        _read_reports(spark, data_dir), _read_records(spark, data_dir)
    )


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "death_reports")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipality_records")
