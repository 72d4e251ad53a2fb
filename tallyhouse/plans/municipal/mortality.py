"""Mortality reports on one cleaned year of the sheet.

Counts that exceed 32 bits are excluded as data entry errors that would dominate every sum. Cleaned
rows are already partitioned by place, so per-municipality operations need no further shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cells import is_valid_count
from tallyhouse.functions.conditions import first_matching_condition
from tallyhouse.functions.dates import (
    calendar_window,
    format_date,
    month_start,
    week_start,
)
from tallyhouse.functions.rates import per_100k, sum_by_region
from tallyhouse.plans.municipal.cleaning import PLACE_KEY

_CODE_SENTINEL = -1


def filter_plausible_deaths(deaths: DataFrame) -> DataFrame:
    """Keep the cleaned rows whose count fits the warehouse's integer range."""
    return deaths.filter(is_valid_count(F.col("muertes")))


def deaths_rollup(deaths: DataFrame) -> DataFrame:
    """Roll up deaths and death rates by municipality, department and country, per month and year."""
    monthly_totals = (
        filter_plausible_deaths(deaths)
        .groupBy(*PLACE_KEY, "poblacion", month_start("fecha").alias("month"))
        .agg(F.sum("muertes").alias("muertes"))
    )
    month = format_date(F.col("month"))
    month_and_year = F.array(F.substring(month, 1, 7), F.substring(month, 1, 4))
    # Aggregate to one row per municipality and period to avoid double-counting population.
    period_totals = (
        monthly_totals.withColumn("period", F.explode(month_and_year))
        .groupBy(*PLACE_KEY, "poblacion", "period")
        .agg(F.sum("muertes").alias("muertes"))
    )
    grouping_sets = [
        [*PLACE_KEY, "period"],
        ["codigo_departamento", "period"],
        ["period"],
    ]
    area_totals = period_totals.groupingSets(grouping_sets, *PLACE_KEY, "period").agg(
        F.sum("muertes").alias("muertes"),
        F.count("*").alias("n_municipalities"),
        F.sum("poblacion").alias("poblacion"),
    )
    scope = first_matching_condition(
        country=F.col("codigo_departamento").isNull(),
        department=F.col("codigo_municipio").isNull(),
        municipality=F.lit(True),
    )
    rate = per_100k(F.col("muertes"), F.col("poblacion"))
    return area_totals.select(
        scope.alias("scope"), "*", rate.alias("deaths_per_100k")
    ).fillna(_CODE_SENTINEL, subset=PLACE_KEY)


def mortality_ranking(deaths: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each department's top municipalities by death rate, breaking ties by lowest code."""
    rates = (
        filter_plausible_deaths(deaths)
        .filter("poblacion > 0")
        .groupBy(*PLACE_KEY, "municipio", "poblacion")
        .agg(F.sum("muertes").alias("muertes"))
        .withColumn("deaths_per_100k", per_100k(F.col("muertes"), F.col("poblacion")))
    )
    # Spark applies the limit in each task before the shuffle, so large departments cause no skew.
    rank_window = Window.partitionBy("codigo_departamento").orderBy(
        F.desc("deaths_per_100k"), "codigo_municipio"
    )
    ranked = rates.withColumn("rank_no", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank_no") <= top_n).select(
        "codigo_departamento", "rank_no", *rates.columns[1:]
    )


def compute_running_deaths(deaths: DataFrame) -> DataFrame:
    """Compute each row's year-to-date total and its trailing total over seven calendar days."""
    day_window = calendar_window(PLACE_KEY, "fecha")
    rolling_window = day_window.rangeBetween(-6, 0)
    return filter_plausible_deaths(deaths).select(
        *PLACE_KEY,
        "fecha",
        F.sum("muertes").over(day_window).alias("deaths_to_date"),
        F.sum("muertes").over(rolling_window).alias("deaths_7d"),
        F.count("*").over(rolling_window).alias("days_7d"),
    )


def compute_capital_interior_rates(deaths: DataFrame) -> DataFrame:
    """Compute weekly deaths per 100,000 reported person-days for the capital and the interior."""
    weekly_totals = (
        filter_plausible_deaths(deaths)
        .withColumn("person_days", F.col("poblacion").cast("double"))
        .groupBy(week_start("fecha").alias("week_start"))
        .agg(*sum_by_region("muertes"), *sum_by_region("person_days"))
    )
    capital_rate = per_100k(F.col("muertes_capital"), F.col("person_days_capital"))
    interior_rate = per_100k(F.col("muertes_interior"), F.col("person_days_interior"))
    return weekly_totals.select(
        "week_start",
        "muertes_capital",
        "muertes_interior",
        capital_rate.alias("rate_capital"),
        interior_rate.alias("rate_interior"),
        F.try_divide(capital_rate, interior_rate).alias("rate_ratio"),
    )
