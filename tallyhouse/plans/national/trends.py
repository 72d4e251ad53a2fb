"""Trend reports on the cleaned national series. Missing dates are excluded, never treated as 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_window, week_start
from tallyhouse.plans.national.cleaning import COUNTRY_DATE_KEY, DAILY_COUNTS


def compute_region_weekly_totals(series_df: DataFrame) -> DataFrame:
    """Aggregate weekly cases, deaths and reporting countries per WHO region and worldwide."""
    sum_exprs = [F.sum(name).alias(name) for name in DAILY_COUNTS]
    weekly_df = (
        series_df.fillna({"who_region": "UNKNOWN"})
        .groupBy(
            "who_region",
            week_start("date_reported").alias("week_start"),
            "country_code",
        )
        .agg(*sum_exprs)
    )
    totals_df = weekly_df.groupingSets(
        [["who_region", "week_start"], ["week_start"]], "who_region", "week_start"
    ).agg(F.count_distinct("country_code").alias("n_countries"), *sum_exprs)
    scope = F.when(F.col("who_region").isNull(), "world").otherwise("region")
    return totals_df.select(scope.alias("scope"), "*").fillna({"who_region": "ALL"})


def compute_daily_trends(series_df: DataFrame) -> DataFrame:
    """Compute 7-day rolling averages, week-over-week case growth and the case fatality ratio."""
    country_window = calendar_window(["country_code"], "date_reported")
    current_week = country_window.rangeBetween(-6, 0)
    previous_week = country_window.rangeBetween(-13, -7)
    avg_cases = F.avg("new_cases").over(current_week)
    return series_df.select(
        *COUNTRY_DATE_KEY,
        F.count("*").over(current_week).alias("n_days"),
        avg_cases.alias("avg_cases"),
        F.avg("new_deaths").over(current_week).alias("avg_deaths"),
        F.try_divide(avg_cases, F.avg("new_cases").over(previous_week)).alias(
            "case_growth"
        ),
        F.try_divide("cumulative_deaths", "cumulative_cases").alias("fatality_ratio"),
    )


def find_yearly_peaks(series_df: DataFrame) -> DataFrame:
    """Return the peak week per country, year and measure, breaking ties by earliest week.

    Each week is assigned entirely to the year its Monday falls in.
    """
    weekly_df = series_df.groupBy(
        "country_code", week_start("date_reported").alias("week")
    ).agg(F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"))
    totals_df = weekly_df.unpivot(
        ["country_code", "week"], ["cases", "deaths"], "measure", "total"
    )
    return totals_df.groupBy(
        "country_code", F.year("week").alias("report_year"), "measure"
    ).agg(
        F.min_by("week", F.struct(-F.col("total"), "week")).alias("peak_week"),
        F.max("total").alias("peak_count"),
        F.sum("total").alias("year_count"),
    )


def case_death_lag(series_df: DataFrame, max_lag: int = 28) -> DataFrame:
    """Compute the Pearson correlation of cases with deaths ``lag_days`` later, per country and lag.

    The correlation is null if there are fewer than three pairs or either variable is constant.
    """
    cases, deaths = F.col("cases"), F.col("deaths")
    lags_df = _build_daily_arrays(series_df).withColumn(
        "lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))
    )
    daily_df = lags_df.select(
        "*", F.posexplode_outer("daily_cases").alias("index", "cases")
    )
    deaths_at_lag = F.get("daily_deaths", F.col("index") + F.col("lag_days"))
    # Keep unmatched days as nulls so that a lag with no pairs still produces an output row.
    pairs_df = daily_df.select(
        "country_code",
        "lag_days",
        F.when(deaths_at_lag.isNotNull(), cases).alias("cases"),
        F.when(cases.isNotNull(), deaths_at_lag).alias("deaths"),
    )
    both_have_variance = (F.min(cases) < F.max(cases)) & (F.min(deaths) < F.max(deaths))
    stddev_product = F.stddev_pop(cases) * F.stddev_pop(deaths)
    correlation = F.try_divide(F.covar_pop(cases, deaths), stddev_product)
    return pairs_df.groupBy("country_code", "lag_days").agg(
        F.count(cases).alias("n_pairs"),
        F.when((F.count(cases) >= 3) & both_have_variance, correlation).alias(
            "correlation"
        ),
    )


def _build_daily_arrays(series_df: DataFrame) -> DataFrame:
    """Collect each country's counts into null-padded daily arrays, so a lag is an index offset.

    Array size is bounded by the date range. Subtracting the country's minimum count leaves the
    correlation unchanged and preserves precision when very large counts are cast to double.
    """
    countries_df = series_df.groupBy("country_code").agg(
        F.sort_array(F.collect_list(F.struct("date_reported", *DAILY_COUNTS))).alias(
            "rows"
        ),
        *(F.min(name).alias(name) for name in DAILY_COUNTS),
    )

    def build_padded_array(count_column: str) -> Column:
        def pad_preceding_gap(row: Column, index: Column) -> Column:
            previous_date = F.get("rows", index - 1)["date_reported"]
            gap_days = F.coalesce(
                F.datediff(row["date_reported"], previous_date) - 1, F.lit(0)
            )
            value = (row[count_column] - F.col(count_column)).cast("double")
            return F.array_append(
                F.array_repeat(F.lit(None).cast("double"), gap_days), value
            )

        return F.flatten(F.transform("rows", pad_preceding_gap))

    return countries_df.select(
        "country_code",
        build_padded_array("new_cases").alias("daily_cases"),
        build_padded_array("new_deaths").alias("daily_deaths"),
    )
