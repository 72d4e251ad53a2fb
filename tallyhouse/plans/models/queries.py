"""Queries that fit a model to the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import YEAR
from tallyhouse.functions.dates import month_starts
from tallyhouse.plans.models import clustering, forecast, imputation, nowcast
from tallyhouse.plans.municipal.cleaning import clean_lines
from tallyhouse.plans.national.cleaning import clean_national_all
from tallyhouse.sources.sheet import build_days_array, pack_day_columns
from tallyhouse.sources.tables import read_table


def estimate_missing_deaths(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Impute deaths for blank or invalid cells from municipality and day factors."""
    sheet = read_table(spark, data_dir, "municipal_feed")
    lines = clean_lines(pack_day_columns(sheet, year))
    return imputation.impute_missing(lines, build_days_array(sheet, year))


def cluster_death_curves(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Group municipalities into four clusters by monthly death curve to identify shared waves."""
    curves = clustering.build_monthly_curves(
        read_table(spark, data_dir, "death_reports"), year
    )
    return clustering.cluster_curves(curves)


def forecast_weekly_deaths(
    spark: SparkSession, data_dir: str, test_from: str = "2021-10-04"
) -> DataFrame:
    """Train a one-week-ahead death forecast on all countries and test it on later weeks."""
    series = clean_national_all(read_table(spark, data_dir, "national_feed"))
    return forecast.forecast_deaths(series, date.fromisoformat(test_from))


def nowcast_late_deaths(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2021-07",
    last_month: str = "2021-12",
) -> DataFrame:
    """Estimate final deaths for the previous two weeks as of the start of each month."""
    reports = read_table(spark, data_dir, "death_reports")
    records = read_table(spark, data_dir, "municipality_records")
    return nowcast.nowcast(reports, records, month_starts(first_month, last_month))
