"""Clean the national feed into one typed row per country and date.

Each line is validated independently, so an invalid value drops only that line. Validation runs
before deduplication, so a later valid line is kept when the first one is invalid.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.defaults import COUNTRY, DATE_FORMAT, YEAR
from tallyhouse.functions.cells import is_digits, is_missing
from tallyhouse.functions.conditions import all_of, any_of
from tallyhouse.functions.dates import (
    DateFormats,
    calendar_window,
    in_year,
    parse_date_lenient,
)
from tallyhouse.operators.aggregates import keep_first
from tallyhouse.operators.columns import (
    cast_integers,
    nullify_missing_tokens,
    with_computed_once,
)
from tallyhouse.operators.filters import filter_digits
from tallyhouse.operators.series import forward_fill
from tallyhouse.sources.feeds import COUNT_COLUMNS

COUNTRY_DATE_KEY = ("country_code", "date_reported")
DAILY_COUNTS = ("new_cases", "new_deaths")
CUMULATIVE_COUNTS = ("cumulative_cases", "cumulative_deaths")
SERIES_COLUMNS = {
    "country_code": "string",
    "date_reported": "date",
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
}


def filter_valid_lines(
    feed_df: DataFrame,
    country: str | None = None,
    year: int | None = None,
    fmt: DateFormats = DATE_FORMAT,
) -> DataFrame:
    """Keep lines with a country, a valid date and four valid counts; cast the date and counts."""
    return cast_integers(
        filter_digits(
            _parse_and_filter_dates(feed_df, country, year, fmt), COUNT_COLUMNS
        ),
        COUNT_COLUMNS,
    )


def clean_national(
    feed_df: DataFrame,
    country: str = COUNTRY,
    year: int = YEAR,
    missing: str = "drop",
    fmt: DateFormats = DATE_FORMAT,
) -> DataFrame:
    """Clean one country and year, keeping the valid line with the lowest ``line_no`` per date.

    With ``missing="fill"``, missing counts are accepted and filled by ``fill_missing_counts``.
    """
    if missing == "drop":
        series_df = keep_first(
            filter_valid_lines(feed_df, country, year, fmt),
            ["date_reported"],
            ["line_no"],
        )
    elif missing == "fill":
        series_df = fill_missing_counts(
            build_series_with_nulls(feed_df, year, country, fmt)
        )
    else:
        raise ValueError(f"missing must be 'drop' or 'fill', not {missing!r}")
    return series_df.select("date_reported", *COUNT_COLUMNS)


def clean_national_all(feed_df: DataFrame) -> DataFrame:
    """Return the cleaned series for all countries and years. Country codes are not normalized."""
    series_df = nullify_missing_tokens(
        keep_first(filter_valid_lines(feed_df), COUNTRY_DATE_KEY, ["line_no"]),
        ["who_region"],
    )
    return series_df.select(*COUNTRY_DATE_KEY, "who_region", *COUNT_COLUMNS)


def build_series_with_nulls(
    feed_df: DataFrame,
    year: int = YEAR,
    country: str | None = None,
    fmt: DateFormats = DATE_FORMAT,
) -> DataFrame:
    """Build one year's series for one or all countries, keeping missing counts as nulls."""
    counts_valid_or_missing = all_of(
        is_digits(F.col(name)) | is_missing(name) for name in COUNT_COLUMNS
    )
    valid_df = cast_integers(
        _parse_and_filter_dates(feed_df, country, year, fmt).filter(
            counts_valid_or_missing
        ),
        COUNT_COLUMNS,
    )
    return keep_first(valid_df, COUNTRY_DATE_KEY, ["line_no"]).select(
        *COUNTRY_DATE_KEY, *COUNT_COLUMNS
    )


def fill_missing_counts(series_df: DataFrame) -> DataFrame:
    """Zero-fill daily counts and forward-fill totals, flagging affected rows as ``had_missing``."""
    flagged_df = series_df.withColumn(
        "had_missing", any_of(F.col(name).isNull() for name in COUNT_COLUMNS)
    )
    zero_filled_df = flagged_df.fillna(0, subset=DAILY_COUNTS)
    return forward_fill(
        zero_filled_df, CUMULATIVE_COUNTS, ["date_reported"], ["country_code"]
    )


def fill_date_gaps(series_df: DataFrame) -> DataFrame:
    """Add each country's missing dates, with zero daily counts and forward-filled totals."""
    report_date = F.col("date_reported")
    next_report_date = F.lead(report_date).over(
        calendar_window(["country_code"], "date_reported")
    )
    gap_lengths_df = series_df.withColumn(
        "_skipped", F.zeroifnull(F.datediff(next_report_date, report_date) - 1)
    )
    exploded_df = gap_lengths_df.withColumn(
        "_later", F.explode(F.sequence(F.lit(0), "_skipped"))
    )
    is_reported = F.col("_later") == 0
    return exploded_df.withColumns(
        {
            "date_reported": F.date_add(report_date, "_later"),
            **{
                name: F.when(is_reported, F.col(name)).otherwise(0)
                for name in DAILY_COUNTS
            },
        }
    ).select(*COUNTRY_DATE_KEY, *COUNT_COLUMNS, is_reported.alias("reported"))


def _parse_and_filter_dates(
    feed_df: DataFrame, country: str | None, year: int | None, fmt: DateFormats
) -> DataFrame:
    # Filter country and year on the raw strings so the predicates can be pushed down to the scan.
    predicate = (
        ~is_missing("country_code")
        if country is None
        else F.col("country_code") == country
    )
    report_date = F.col("date_reported")
    if year is not None and isinstance(fmt, str) and fmt.endswith("/yyyy"):
        predicate &= report_date.endswith(f"/{year}")
    parsed_df = with_computed_once(
        feed_df.filter(predicate), "date_reported", parse_date_lenient(report_date, fmt)
    )
    return parsed_df.filter(
        report_date.isNotNull() if year is None else in_year(report_date, year)
    )
