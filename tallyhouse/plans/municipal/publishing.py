"""Publish the cleaned deaths as a table partitioned by year and as monthly CSV sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.municipal.cleaning import (
    DEATH_COLUMNS,
    PLACE_KEY,
    clean_municipal,
)
from tallyhouse.plans.municipal.mortality import filter_plausible_deaths
from tallyhouse.sinks.csv_export import CsvExport
from tallyhouse.sinks.store import TableStore, Table, partition_by_year

MUNICIPAL_DEATHS = Table("municipal_deaths", DEATH_COLUMNS, partition_by_year("fecha"))

_MONTH_COLUMNS = {month: f"m{month:02d}" for month in range(1, 13)}
_SHEET_LABELS = (*PLACE_KEY, "municipio", "poblacion")

MONTHLY_SHEET = CsvExport(
    "monthly_sheet",
    {
        **{name: DEATH_COLUMNS[name] for name in _SHEET_LABELS},
        **dict.fromkeys(_MONTH_COLUMNS.values(), "bigint"),
    },
    folder_by="codigo_departamento",
)


def backfill(sheet: DataFrame, store: TableStore, year: int | None = None) -> None:
    """Write the cleaned rows for all years, or overwrite only the partition for ``year``."""
    with store.transaction():
        years = None if year is None else [year]
        store.replace(MUNICIPAL_DEATHS, clean_municipal(sheet, year), years)


def compute_yearly_coverage(deaths: DataFrame) -> DataFrame:
    """Compute the number of reported days, total deaths and date range per year and place."""
    return deaths.groupBy(F.year("fecha").alias("report_year"), *PLACE_KEY).agg(
        F.count("*").alias("n_days"),
        F.sum("muertes").alias("muertes"),
        F.min("fecha").alias("first_date"),
        F.max("fecha").alias("last_date"),
    )


def monthly_sheet(deaths: DataFrame) -> DataFrame:
    """Pivot a cleaned year to one row per place and one column per month (null if it has no data)."""
    with_month = filter_plausible_deaths(deaths).withColumn("month", F.month("fecha"))
    pivoted = (
        with_month.groupBy(*_SHEET_LABELS)
        .pivot("month", list(_MONTH_COLUMNS))
        .sum("muertes")
    )
    return pivoted.toDF(*MONTHLY_SHEET.columns)
