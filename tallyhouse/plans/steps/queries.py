"""Queries that each run a single pipeline step on its raw source table.

Steps equivalent to a built-in DataFrame method call that method directly.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import (
    BATCH_SIZE,
    CAPITAL_CODE,
    COUNTRY,
    DATE_FORMAT,
    DEPARTMENT_CODES,
    YEAR,
)
from tallyhouse.functions import dates
from tallyhouse.functions.cells import parse_digits
from tallyhouse.functions.names import MAX_NAME_LENGTH, NAME_PATTERN
from tallyhouse.operators import (
    aggregates,
    batches,
    columns,
    constraints,
    filters,
    joins,
    ordering,
    reshape,
    series,
)
from tallyhouse.plans.municipal import cleaning as municipal
from tallyhouse.plans.national import cleaning as national
from tallyhouse.plans.register.records import (
    CODE,
    RECORD_ORDER,
    get_registered_codes,
    filter_usable_records,
)
from tallyhouse.plans.warehouse.star import SUMMARY_COLUMN_MAPPING
from tallyhouse.plans.warehouse.tables import DEATHS, MUNICIPALITIES
from tallyhouse.scratch import checkpoint, create_scratch_folder
from tallyhouse.sinks import store
from tallyhouse.sources.deliveries import parse_csv_texts
from tallyhouse.sources.feeds import COUNT_COLUMNS, LABEL_COLUMNS, MUNICIPAL, NATIONAL
from tallyhouse.sources.tables import read_table

_NATIONAL_COLUMNS = list(NATIONAL.columns.values())
_REPORT_LOAD_ORDER = (*DEATHS.load_order, "report_id")
# Memory footprint of a raw national feed row (eight strings) relative to a numeric row.
_RAW_LINE_WEIGHT = 3


# Reading


def csv_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode well-formed data lines in ``municipal_files`` into fields and their positions."""
    delivery = parse_csv_texts(
        read_table(spark, data_dir, "municipal_files"), MUNICIPAL
    )
    lines = delivery.data_lines().filter(~F.col("malformed"))
    return lines.select(
        "file_id", "line_no", F.posexplode("fields").alias("place", "field")
    )


def header_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header of each file in ``national_files`` with the byte-order mark stripped."""
    delivery = parse_csv_texts(read_table(spark, data_dir, "national_files"), NATIONAL)
    return delivery.files.select("file_id", "header")


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value tokens in the national feed with nulls."""
    return columns.nullify_missing_tokens(_feed(spark, data_dir), _NATIONAL_COLUMNS)


# Columns and values


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the national feed's date and count columns to match the warehouse schema."""
    return _feed(spark, data_dir).withColumnsRenamed(SUMMARY_COLUMN_MAPPING)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the national feed's label columns, which a single-country series does not need."""
    return _feed(spark, data_dir).drop("country_code", "country", "who_region")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the national feed columns used by the summary table."""
    return columns.project_columns(_feed(spark, data_dir), SUMMARY_COLUMN_MAPPING)


def unpivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the municipal feed to one row per line and date column, keeping raw values."""
    wide_df = read_table(spark, data_dir, "municipal_feed")
    return reshape.unpivot_wide(
        wide_df, ["line_no", *LABEL_COLUMNS], "day_column", "muertes"
    )


def parse_date_lenient(
    spark: SparkSession, data_dir: str, fmt: dates.DateFormats = DATE_FORMAT
) -> DataFrame:
    """Parse the date of each national feed row, returning null for invalid dates."""
    parsed_date = dates.parse_date_lenient(F.col("date_reported"), fmt)
    return _feed(spark, data_dir).select(
        "line_no", "date_reported", parsed_date.alias("fecha")
    )


def parse_date_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null municipal feed cells per date. Fail if a column name is not a valid date."""
    cells = unpivot_wide(spark, data_dir)
    non_null_counts = cells.groupBy("day_column").agg(F.count("muertes").alias("cells"))
    parsed_date = dates.parse_date_strict(
        F.regexp_replace("day_column", r"\Ad_", ""), "M_d_yyyy"
    )
    return non_null_counts.select(parsed_date.alias("fecha"), "cells")


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep national feed rows with digit-only counts and cast those counts to integers."""
    return columns.cast_integers(filter_digits(spark, data_dir), COUNT_COLUMNS)


def upper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipal feed labels with both name columns uppercased."""
    return columns.upper_case(_read_labels(spark, data_dir), municipal.NAME_COLUMNS)


def format_date(
    spark: SparkSession, data_dir: str, fmt: str = dates.ISO_FORMAT
) -> DataFrame:
    """Format death report dates as strings, using ISO format by default."""
    return _read_reports(spark, data_dir).withColumn(
        "fecha", dates.format_date(F.col("fecha"), fmt)
    )


# Filters and missing values


def filter_equals(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Keep national feed rows that exactly match the given country code."""
    return _feed(spark, data_dir).filter(F.col("country_code") == country)


def filter_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of municipal feed rows whose department code is in the valid range."""
    department_code = parse_digits(F.col("codigo_departamento"))
    return _read_labels(spark, data_dir).filter(
        department_code.between(*DEPARTMENT_CODES)
    )


def filter_year(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Keep death reports for dates in the given year."""
    return filters.filter_year(_read_reports(spark, data_dir), "fecha", year)


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep death reports with a non-negative count."""
    return _read_reports(spark, data_dir).filter(F.col("muertes") >= 0)


def filter_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep national feed rows whose four count columns contain only digits."""
    return filters.filter_digits(_feed(spark, data_dir), COUNT_COLUMNS)


def filter_regex(
    spark: SparkSession, data_dir: str, pattern: str = NAME_PATTERN
) -> DataFrame:
    """Return the labels of municipal feed rows where both names match ``pattern``."""
    return filters.filter_regex(
        _read_labels(spark, data_dir), municipal.NAME_COLUMNS, pattern
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop death reports with a null municipality code or date."""
    return _read_reports(spark, data_dir).dropna(subset=[CODE, "fecha"])


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop national feed rows in which every value is missing."""
    return null_tokens(spark, data_dir).dropna(how="all", subset=_NATIONAL_COLUMNS)


def fill_constant(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Fill each country's null daily counts for the year with 0; cumulative nulls remain."""
    series_with_nulls = national.build_series_with_nulls(_feed(spark, data_dir), year)
    return series_with_nulls.fillna(0, subset=national.DAILY_COUNTS)


def forward_fill(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Forward-fill each country's cumulative counts for the year; daily nulls remain."""
    series_with_nulls = national.build_series_with_nulls(_feed(spark, data_dir), year)
    return series.forward_fill(
        series_with_nulls,
        national.CUMULATIVE_COUNTS,
        ["date_reported"],
        ["country_code"],
    )


def split_by_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each register record as ``capital`` or ``other`` based on its department."""
    in_capital = F.col("codigo_departamento") == CAPITAL_CODE
    capital_df, other_df = filters.split_by_predicate(
        _read_records(spark, data_dir), in_capital
    )
    return capital_df.withColumn("side", F.lit("capital")).unionByName(
        other_df.withColumn("side", F.lit("other"))
    )


# Grouping and joining


def group_sum(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Sum deaths by date in the cleaned municipal feed."""
    deaths = municipal.clean_municipal(
        read_table(spark, data_dir, "municipal_feed"), year
    )
    return deaths.groupBy("fecha").agg(F.sum("muertes").alias("muertes"))


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent code per department name among valid municipal feed rows."""
    valid_lines = municipal.filter_valid_lines(_read_labels(spark, data_dir))
    return aggregates.group_mode(valid_lines, ["departamento"], "codigo_departamento")


def keep_modal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of valid municipal feed rows with their department's most frequent code."""
    return municipal.filter_modal_code_lines(_read_labels(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the municipality dimension columns from the register and deduplicate the rows."""
    return _read_records(spark, data_dir).select(*MUNICIPALITIES.columns).distinct()


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the national feed on raw country code and date, keeping the first row."""
    feed = _feed(spark, data_dir)
    return aggregates.keep_first(
        feed, national.COUNTRY_DATE_KEY, ["line_no"], _RAW_LINE_WEIGHT
    )


def left_join(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Left join the cleaned national series to municipal death totals; unmatched dates get null."""
    daily_totals = group_sum(spark, data_dir, year).withColumnRenamed(
        "fecha", "date_reported"
    )
    national_series = national.clean_national(_feed(spark, data_dir), year=year)
    return national_series.join(daily_totals, "date_reported", "left")


def attach_measures(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Add daily municipal death totals and death report counts to the cleaned national series."""
    measures = {
        "sheet_deaths": group_sum(spark, data_dir, year),
        "n_reports": _read_reports(spark, data_dir).groupBy("fecha").count(),
    }
    national_series = national.clean_national(_feed(spark, data_dir), year=year)
    return joins.attach_measures(national_series, "date_reported", measures)


# Constraints and loading


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag death reports with a null in a required column."""
    return constraints.check_not_null(
        _read_reports(spark, data_dir), DEATHS.offered_columns
    )


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag register records that exceed the warehouse's name length or integer range."""
    max_lengths = {"nombre_municipio": MAX_NAME_LENGTH}
    return constraints.check_domain(
        _read_records(spark, data_dir), max_lengths, [CODE, "poblacion"]
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag register records that duplicate the code of an earlier record."""
    return constraints.check_primary_key(
        _read_records(spark, data_dir), [CODE], RECORD_ORDER
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag death reports whose code has no usable record in the register."""
    parent_keys = get_registered_codes(_read_records(spark, data_dir))
    return constraints.check_foreign_key(_read_reports(spark, data_dir), parent_keys)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate death reports and sort them in fact table load order."""
    return ordering.sort_rows(
        _read_reports(spark, data_dir).distinct(), _REPORT_LOAD_ORDER
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate death reports and assign surrogate keys in load order, starting at 1."""
    reports = _read_reports(spark, data_dir).distinct()
    return ordering.add_surrogate_key(reports, DEATHS.key, _REPORT_LOAD_ORDER)


def assign_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign each death report a row number and batch ID in load order."""
    return batches.assign_batches(_read_numbered_reports(spark, data_dir), batch_size)


def atomic_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return each death report's batch and rejection reason, if any, in a simulated fact load."""
    load_result = _simulate_report_load(spark, data_dir, batch_size)
    df = load_result.rejected.unionByName(
        load_result.accepted, allowMissingColumns=True
    )
    return df.select("report_id", batches.BATCH_ID, batches.ACCEPTED_NO, batches.REASON)


def load_report(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Summarize row and batch counts for a simulated fact load of the death reports."""
    log = _simulate_report_load(spark, data_dir, batch_size).log
    return batches.build_load_report(
        log.withColumn("table_name", F.lit(DEATHS.name)), [DEATHS.name]
    )


def table_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the raw register, overwrite it with deduplicated records, and read it back."""
    records = _read_records(spark, data_dir)
    target = target or create_scratch_folder(spark)
    table = store.Table.like(records, "municipality_records")
    store.refresh_table(records, target, table)
    return store.refresh_table(records.distinct(), target, table)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "national_feed")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipal_feed").select(
        "line_no", *LABEL_COLUMNS
    )


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "death_reports")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipality_records")


def _read_numbered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordering.number_rows(
        _read_reports(spark, data_dir).distinct(), _REPORT_LOAD_ORDER
    ).rows()


def _simulate_report_load(
    spark: SparkSession, data_dir: str, batch_size: int
) -> batches.LoadResult:
    table_constraints = DEATHS.constraints(
        parent_keys=get_registered_codes(_read_records(spark, data_dir))
    )
    return batches.atomic_batches(
        _read_numbered_reports(spark, data_dir), table_constraints, batch_size
    )
