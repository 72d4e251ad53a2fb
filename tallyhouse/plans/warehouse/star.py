"""Build the dimension and fact rows for a load, before any constraint is checked."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import CAPITAL_CODE
from tallyhouse.functions.conditions import first_matching_condition
from tallyhouse.functions.rates import exact_sum, sum_by_region
from tallyhouse.operators.columns import project_columns
from tallyhouse.operators.joins import KeyCounts
from tallyhouse.operators.ordering import Numbering, number_rows
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.municipal.cleaning import clean_lines, daily_deaths
from tallyhouse.plans.national.cleaning import clean_national
from tallyhouse.plans.warehouse.tables import (
    DEATHS,
    DEPARTMENTS,
    MUNICIPALITIES,
    SUMMARY,
    TableInputs,
    WarehouseTable,
)
from tallyhouse.rules import CleaningRules
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.sheet import build_days_array, pack_day_columns

# Maps national series columns to their names in the summary table.
SUMMARY_COLUMN_MAPPING = {
    "date_reported": "fecha",
    "new_cases": "casos_nuevos",
    "cumulative_cases": "casos_acumulados",
    "new_deaths": "muertes_nuevas",
    "cumulative_deaths": "muertes_acumuladas",
}


def build_dim_department(cleaned_df: DataFrame) -> DataFrame:
    """Return the distinct departments in cleaned data. A code may have several spellings."""
    renamed_df = cleaned_df.withColumnRenamed("departamento", "nombre_departamento")
    return renamed_df.select(*DEPARTMENTS.offered_columns).distinct()


def build_dim_municipality(cleaned_df: DataFrame) -> DataFrame:
    """Return the distinct municipalities in cleaned data. A code may appear in several rows."""
    renamed_df = cleaned_df.withColumnRenamed("municipio", "nombre_municipio")
    return renamed_df.select(*MUNICIPALITIES.offered_columns).distinct()


def build_fact_municipal_deaths(deaths_df: DataFrame) -> DataFrame:
    """Return one fact per cleaned row, keeping duplicates and days with zero deaths."""
    return deaths_df.select(*DEATHS.offered_columns)


def daily_summary(
    national_df: DataFrame, deaths_df: DataFrame, capital_code: int = CAPITAL_CODE
) -> DataFrame:
    """Left join the national series to daily municipal death totals for capital and interior."""
    region_totals_df = deaths_df.groupBy("fecha").agg(
        *sum_by_region("muertes", capital_code, exact_sum)
    )
    return project_columns(national_df, SUMMARY_COLUMN_MAPPING).join(
        region_totals_df, "fecha", "left"
    )


def reconcile_death_counts(national_df: DataFrame, deaths_df: DataFrame) -> DataFrame:
    """Compare national and municipal death counts for every date in either source."""
    reported_df = national_df.select("date_reported", "new_deaths").toDF(
        "fecha", "national_deaths"
    )
    municipal_totals_df = deaths_df.groupBy("fecha").agg(
        F.sum("muertes").alias("municipal_deaths"),
        F.count("*").alias("n_municipal_rows"),
    )
    difference = F.col("national_deaths") - F.col("municipal_deaths")
    status = first_matching_condition(
        national_only=F.col("municipal_deaths").isNull(),
        municipal_only=F.col("national_deaths").isNull(),
        equal=difference == 0,
        different=difference != 0,
    )
    joined_df = reported_df.join(municipal_totals_df, "fecha", "full").fillna(
        {"n_municipal_rows": 0}
    )
    return joined_df.withColumns({"difference": difference, "status": status})


def materialize_clean_sheet(
    sheet: DataFrame, rules: CleaningRules
) -> tuple[DataFrame, Column]:
    """Clean and checkpoint the sheet. Return its lines and the dates of its day columns."""
    lines = clean_lines(
        pack_day_columns(sheet, rules.year, rules.date_format), rules.department_codes
    )
    return checkpoint(lines), build_days_array(sheet, rules.year, rules.date_format)


def offers_from_lines(
    feed: DataFrame | None, lines: DataFrame, days: Column, rules: CleaningRules
) -> TableInputs:
    """Build each table's input from cleaned sheet lines. Omit the summary if ``feed`` is None."""
    deaths_df = daily_deaths(lines, days)
    inputs = {
        DEPARTMENTS: build_dim_department(lines),
        MUNICIPALITIES: build_dim_municipality(lines),
        DEATHS: build_fact_municipal_deaths(deaths_df),
    }
    if feed is not None:
        national_df = clean_national(
            feed, rules.country, rules.year, rules.missing, rules.date_format
        )
        inputs[SUMMARY] = daily_summary(national_df, deaths_df, rules.capital_code)
    return inputs


def offers_from_feeds(
    feed: DataFrame | None, sheet: DataFrame, rules: CleaningRules = CleaningRules()
) -> TableInputs:
    """Clean the sheet once and build each table's input rows."""
    return offers_from_lines(feed, *materialize_clean_sheet(sheet, rules), rules)


def estimate_sort_rows(
    table: WarehouseTable, input_df: DataFrame, key_counts: KeyCounts | None = None
) -> int:
    """Estimate the row count for sizing a sort. Only the fact table is worth a scan to count."""
    if key_counts is not None:
        return key_counts.total
    return input_df.count() if table is DEATHS else 0


def number_in_load_order(
    spark: SparkSession, inputs: TableInputs
) -> dict[WarehouseTable, Numbering]:
    """Assign row numbers to each table's input in load order."""

    def number_table_rows(table: WarehouseTable) -> Numbering:
        return number_rows(
            inputs[table], table.load_order, estimate_sort_rows(table, inputs[table])
        )

    return dict(
        zip(inputs, run_in_parallel(spark, number_table_rows, inputs), strict=True)
    )
