"""Queries over ``national_feed``. Writes go to a scratch folder unless ``target`` is given."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import COUNTRY, DATE_FORMAT, YEAR
from tallyhouse.functions.dates import DateFormats
from tallyhouse.plans.national import cleaning, publishing, quality, replay, trends
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sinks.store import TableStore, quarantine, refresh_table
from tallyhouse.sources.tables import read_table


def clean_national(
    spark: SparkSession,
    data_dir: str,
    country: str = COUNTRY,
    year: int = YEAR,
    missing: str = "drop",
    fmt: DateFormats = DATE_FORMAT,
) -> DataFrame:
    """Return one validated, typed row per date for one country and year."""
    return cleaning.clean_national(_feed(spark, data_dir), country, year, missing, fmt)


def clean_national_all(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean all countries and years in one run and store the result partitioned by year."""
    target = target or create_scratch_folder(spark)
    return refresh_table(
        _read_clean_series(spark, data_dir), target, publishing.NATIONAL_SERIES
    )


def clean_national_filled(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Clean one year for all countries, filling missing counts instead of dropping rows."""
    return cleaning.fill_missing_counts(
        cleaning.build_series_with_nulls(_feed(spark, data_dir), year)
    )


def national_full_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's series with gaps filled between its first and last dates."""
    return cleaning.fill_date_gaps(_read_clean_series(spark, data_dir))


def national_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the lines dropped by cleaning and list them with their rejection reasons."""
    rejected_df = quality.find_rejected_lines(_feed(spark, data_dir))
    quarantine_df = quarantine(
        rejected_df, target or create_scratch_folder(spark), "national_rejects"
    )
    return quarantine_df.select("line_no", "reason", "kept_line_no")


def replay_national_quarantine(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    formats: DateFormats = ("yyyy-MM-dd", "M/d/yy"),
) -> DataFrame:
    """Write the series and quarantine tables, then recover lines that use other date formats."""
    store = TableStore(spark, target or create_scratch_folder(spark))
    replay.store_with_quarantine(_feed(spark, data_dir), store)
    return replay.with_stored_counts(replay.replay_bad_dates(store, formats), store)


def national_conflicting_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country-date keys where deduplication discards conflicting counts."""
    return quality.find_conflicting_duplicates(_feed(spark, data_dir))


def cumulative_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates where a cumulative total decreases or is inconsistent with the daily count."""
    return quality.cumulative_breaks(_read_clean_series(spark, data_dir))


def region_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cases and deaths per WHO region and worldwide."""
    return trends.compute_region_weekly_totals(_read_clean_series(spark, data_dir))


def national_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 7-day averages, week-over-week growth and case fatality ratio per country and date."""
    return trends.compute_daily_trends(_read_clean_series(spark, data_dir))


def national_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak weeks for cases and for deaths per country and year."""
    return trends.find_yearly_peaks(_read_clean_series(spark, data_dir))


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's correlation between cases and deaths at lags of up to four weeks."""
    return trends.case_death_lag(_read_clean_series(spark, data_dir))


def export_national_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the cleaned series as sorted CSV files partitioned by year, and read them back."""
    target = target or create_scratch_folder(spark)
    publishing.export_series(_read_clean_series(spark, data_dir), target)
    return publishing.read_exported_series(spark, target)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "national_feed")


def _read_clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_national_all(_feed(spark, data_dir))
