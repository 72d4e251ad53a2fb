"""National feed quality checks: rejected lines, conflicting duplicates and inconsistent totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import is_digits, is_missing
from tallyhouse.functions.conditions import all_of, any_of, first_matching_condition
from tallyhouse.functions.dates import calendar_window, parse_date_lenient
from tallyhouse.operators.columns import with_computed_once
from tallyhouse.operators.joins import flag_possible_matches, lookup, measure
from tallyhouse.plans.national.cleaning import COUNTRY_DATE_KEY, filter_valid_lines
from tallyhouse.scratch import stage
from tallyhouse.sources.feeds import COUNT_COLUMNS, NATIONAL


def find_rejected_lines(feed_df: DataFrame) -> DataFrame:
    """Return the raw lines dropped by cleaning, each with its rejection ``reason``.

    Otherwise valid duplicates of a country and date reference the retained line in ``kept_line_no``.
    """
    validation_error = first_matching_condition(
        empty_row=all_of(map(is_missing, NATIONAL.columns.values())),
        no_country=is_missing("country_code"),
        bad_date=F.col("_day").isNull(),
        missing_count=any_of(map(is_missing, COUNT_COLUMNS)),
        bad_count=any_of(~is_digits(F.col(name)) for name in COUNT_COLUMNS),
    )
    parsed_df = feed_df.withColumn("_day", parse_date_lenient(F.col("date_reported")))
    duplicate_keys = measure(
        filter_valid_lines(feed_df)
        .groupBy("country_code", F.col("date_reported").alias("_day"))
        .agg(F.min("line_no").alias("_kept"), F.max("line_no").alias("_last"))
        .filter(F.col("_kept") < F.col("_last"))
        .drop("_last")
    )
    classified_df = with_computed_once(parsed_df, "_fault", validation_error)
    join_keys = ["country_code", "_day"]
    if not duplicate_keys.fits_broadcast:
        # Most lines are valid and unique, so filter them out before the join to reduce the shuffle.
        flagged_df = flag_possible_matches(
            classified_df, duplicate_keys, join_keys, "_may_repeat"
        )
        classified_df = stage(
            flagged_df.filter(F.col("_fault").isNotNull() | F.col("_may_repeat"))
        )
    joined_df = lookup(classified_df, duplicate_keys, join_keys, "left")
    is_duplicate = F.col("_fault").isNull() & (F.col("line_no") > F.col("_kept"))
    return joined_df.select(
        *feed_df.columns,
        F.when(is_duplicate, "repeated_date")
        .otherwise(F.col("_fault"))
        .alias("reason"),
        F.when(is_duplicate, F.col("_kept")).alias("kept_line_no"),
    ).dropna(subset=["reason"])


def find_conflicting_duplicates(feed_df: DataFrame) -> DataFrame:
    """Return country-date keys whose valid lines conflict, with the first and last daily counts."""
    versions_df = (
        filter_valid_lines(feed_df)
        .groupBy(*COUNTRY_DATE_KEY, *COUNT_COLUMNS)
        .agg(
            F.count("*").alias("lines"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )
    key_summary_df = versions_df.groupBy(*COUNTRY_DATE_KEY).agg(
        F.sum("lines").alias("n_lines"),
        F.count("*").alias("n_versions"),
        F.min_by("new_cases", "first_line").alias("first_new_cases"),
        F.max_by("new_cases", "last_line").alias("last_new_cases"),
        F.min_by("new_deaths", "first_line").alias("first_new_deaths"),
        F.max_by("new_deaths", "last_line").alias("last_new_deaths"),
    )
    return key_summary_df.filter(F.col("n_versions") > 1)


def cumulative_breaks(series_df: DataFrame) -> DataFrame:
    """Find dates where a total decreases or its one-day change differs from the daily count."""
    country_window = calendar_window(["country_code"], "date_reported")

    def build_change_struct(metric: str) -> Column:
        total = F.col(f"cumulative_{metric}")
        return F.struct(
            F.lit(metric).alias("measure"),
            F.lag("date_reported").over(country_window).alias("previous_date"),
            (total - F.lag(total).over(country_window)).alias("total_change"),
            F.col(f"new_{metric}").alias("new_count"),
        )

    changes_df = series_df.withColumn(
        "_steps", F.array(build_change_struct("cases"), build_change_struct("deaths"))
    )
    is_next_day = F.datediff("date_reported", "previous_date") == 1
    violation = first_matching_condition(
        decrease=F.col("total_change") < 0,
        mismatch=is_next_day & (F.col("total_change") != F.col("new_count")),
    )
    classified_df = changes_df.select(*COUNTRY_DATE_KEY, F.inline("_steps")).withColumn(
        "problem", violation
    )
    return classified_df.dropna(subset=["problem"])
