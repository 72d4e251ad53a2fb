"""Recover quarantined national feed lines that use alternative date formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import is_digits
from tallyhouse.functions.conditions import all_of, first_matching_condition
from tallyhouse.functions.dates import DateFormats, parse_date_lenient
from tallyhouse.operators.aggregates import keep_first
from tallyhouse.operators.columns import nullify_missing_tokens
from tallyhouse.operators.joins import measure, possible_matches
from tallyhouse.plans.national.cleaning import (
    COUNTRY_DATE_KEY,
    clean_national_all,
    filter_valid_lines,
)
from tallyhouse.plans.national.publishing import NATIONAL_SERIES
from tallyhouse.plans.national.quality import find_rejected_lines
from tallyhouse.scratch import stage
from tallyhouse.sinks.store import TableStore, Table
from tallyhouse.sources.feeds import COUNT_COLUMNS, NATIONAL

REJECTED_LINES = Table(
    "national_rejects",
    {
        "line_no": "bigint",
        **dict.fromkeys(NATIONAL.columns.values(), "string"),
        "reason": "string",
        "kept_line_no": "bigint",
    },
)


def store_with_quarantine(feed_df: DataFrame, store: TableStore) -> None:
    """Write the cleaned series for all countries and the rejected lines in one transaction."""
    with store.transaction():
        store.replace(NATIONAL_SERIES, clean_national_all(feed_df))
        store.replace(REJECTED_LINES, find_rejected_lines(feed_df))


def replay_bad_dates(store: TableStore, formats: DateFormats) -> DataFrame:
    """Reprocess lines quarantined as ``bad_date`` and return the ``outcome`` of each.

    A line is ``recovered`` if its date now parses, its counts are valid, and its country-date key
    is in neither the series nor an earlier valid line. Recovered lines are moved to the series
    without modifying existing rows. The rest stay quarantined with their raw values, with the
    outcome as their rejection reason.
    """
    quarantine_df = store.read(REJECTED_LINES)
    has_bad_date = F.col("reason") == "bad_date"
    bad_dates_df = quarantine_df.filter(has_bad_date)
    candidates = measure(
        keep_first(
            filter_valid_lines(bad_dates_df, fmt=formats), COUNTRY_DATE_KEY, ["line_no"]
        )
    )
    series_df = store.read(
        NATIONAL_SERIES, NATIONAL_SERIES.partitioning.values_in(candidates.df)
    )
    # Prefilter the series by the candidates' keys, since it is by far the larger side of the join.
    prefiltered_df = possible_matches(series_df, candidates, COUNTRY_DATE_KEY)
    existing_df = prefiltered_df.join(
        candidates.hinted(), list(COUNTRY_DATE_KEY), "left_semi"
    )
    recovered = measure(
        candidates.df.join(existing_df, list(COUNTRY_DATE_KEY), "left_anti")
    )

    recovered_flags_df = recovered.hinted().select(
        "line_no", F.lit(True).alias("recovered")
    )
    outcome = first_matching_condition(
        bad_date=F.col("day").isNull(),
        bad_count=~all_of(is_digits(F.col(name)) for name in COUNT_COLUMNS),
        recovered=F.col("recovered"),
        repeated_date=F.lit(True),
    )
    parsed_df = bad_dates_df.withColumn(
        "day", parse_date_lenient(F.col("date_reported"), formats)
    )
    classified_df = stage(
        parsed_df.join(recovered_flags_df, "line_no", "left").withColumn(
            "reason", outcome
        )
    )
    with store.transaction():
        store.append(
            NATIONAL_SERIES, nullify_missing_tokens(recovered.df, ["who_region"])
        )
        still_rejected_df = REJECTED_LINES.conform(
            classified_df.filter(F.col("recovered").isNull())
        )
        store.replace(
            REJECTED_LINES, quarantine_df.filter(~has_bad_date).union(still_rejected_df)
        )
    return classified_df.select("line_no", "country_code", "day", "reason").toDF(
        "line_no", *COUNTRY_DATE_KEY, "outcome"
    )


def with_stored_counts(outcomes_df: DataFrame, store: TableStore) -> DataFrame:
    """Add counts from the stored series to the recovered lines in the replay outcomes."""
    is_recovered = F.col("outcome") == "recovered"
    recovered = measure(outcomes_df.filter(is_recovered))
    series_df = possible_matches(
        store.read(NATIONAL_SERIES), recovered, COUNTRY_DATE_KEY
    )
    enriched_df = recovered.hinted().join(
        series_df.drop("who_region"), list(COUNTRY_DATE_KEY)
    )
    return outcomes_df.filter(~is_recovered).unionByName(
        enriched_df, allowMissingColumns=True
    )
