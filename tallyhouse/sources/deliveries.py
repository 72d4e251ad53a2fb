"""Parse and validate delivered CSV files, each using its own header.

A file's ``status`` is the first match among ``empty``, ``missing_column`` (which includes a header
with invalid quoting), ``repeated_column`` and ``bad_date_header``, or ``ok`` otherwise. Data lines
are the non-empty lines after a valid header. A line with invalid quoting or more fields than the
header is malformed; a line with fewer fields is padded with nulls.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import first_matching_condition
from tallyhouse.functions.csv_text import (
    first_line,
    split_fields,
    split_lines,
    strip_byte_order_mark,
)
from tallyhouse.functions.dates import parse_date_lenient
from tallyhouse.operators.columns import nullify_missing_tokens, with_computed_once
from tallyhouse.scratch import stage
from tallyhouse.sources.feeds import FeedSchema

STATUS_OK = "ok"
FILE_ORDER = ("fetched_at", "file_id")
LAYOUT_COLUMNS = ("width", "places", "days", "day_places")


@dataclass(frozen=True)
class Delivery:
    """A collection of files from one feed."""

    feed: FeedSchema
    origin: tuple[str, ...]
    """The columns that identify a file and order the files by arrival."""
    files: DataFrame
    """One row per file: the ``origin`` columns and those added by ``parse_headers``."""
    lines: DataFrame
    """One row per line of a valid file: ``origin`` and layout columns, ``line_no`` and ``line``."""

    def data_lines(self) -> DataFrame:
        """Return the data lines with parsed ``fields`` and ``malformed`` and ``short`` flags."""
        lines_df = self.lines.filter(_is_data_line(F.col("line_no"), F.col("line")))
        parsed_df = with_computed_once(lines_df, "fields", split_fields(F.col("line")))
        return parsed_df.withColumns(
            _build_line_error_flags(F.array_size("fields"), F.col("width"))
        )

    def records(self) -> DataFrame:
        """Parse well-formed data lines into the feed's string columns, with nulls where missing.

        Sheet records also have the arrays ``days`` and ``cells``, the latter holding raw values.
        """
        names = list(self.feed.columns.values())
        columns = [
            F.get("fields", F.col("places")[i]).alias(name)
            for i, name in enumerate(names)
        ]
        if self.feed.has_days:
            cells = F.transform("day_places", lambda index: F.get("fields", index))
            columns += [F.col("days"), cells.alias("cells")]
        valid_df = self.data_lines().filter(~F.col("malformed"))
        return nullify_missing_tokens(
            valid_df.select(*self.origin, "line_no", *columns), names
        )

    def narrowed_to(self, column: str, value: str) -> "Delivery":
        """Filter to lines where ``column`` equals ``value``, keeping all files and malformed lines.

        The result is computed in one pass and staged, so later steps do not reparse every line.
        """
        field_index = F.col("places")[list(self.feed.columns.values()).index(column)]
        filtered_df = self.data_lines().filter(
            F.col("malformed") | (F.get("fields", field_index) == value)
        )
        return replace(self, lines=stage(filtered_df.select(*self.lines.columns)))

    def refused_files(self) -> DataFrame:
        """Return the rejected files with their status."""
        return self.files.filter(F.col("status") != STATUS_OK).drop(*LAYOUT_COLUMNS)

    def malformed_lines(self) -> DataFrame:
        """Return the malformed data lines with their ``origin`` columns."""
        return (
            self.data_lines()
            .filter("malformed")
            .select(*self.origin, "line_no", "line")
        )

    def require_day_headers(self) -> None:
        """Raise ``ValueError`` if a sheet has a header name that is neither a label nor a day."""
        invalid_files_df = self.files.filter(F.col("status") == "bad_date_header")
        if invalid_file := invalid_files_df.select(*self.origin).first():
            raise ValueError(
                f"a header name is not a date in the file {invalid_file.asDict()}"
            )


def parse_csv_texts(files_df: DataFrame, feed: FeedSchema) -> Delivery:
    """Parse a DataFrame holding each file's ``file_id``, ``fetched_at`` and full ``csv_text``."""
    text = F.col("csv_text")
    header = F.when(text != "", strip_byte_order_mark(first_line(text)))
    parsed_files_df = parse_headers(files_df.withColumn("header", header), feed)
    lines_df = parsed_files_df.filter(F.col("status") == STATUS_OK).select(
        *FILE_ORDER,
        *LAYOUT_COLUMNS,
        F.posexplode(split_lines(text)).alias("line_no", "line"),
    )
    numbered_df = lines_df.withColumn("line_no", F.col("line_no").cast("bigint") + 1)
    return Delivery(feed, FILE_ORDER, parsed_files_df, numbered_df)


def split_and_validate_lines(text: Column, header_width: Column) -> Column:
    """Return data lines as an array of (``line_no``, ``line``, ``malformed``, ``short``)."""

    def build_line_struct(line: Column, index: Column) -> Column:
        line_no = index.cast("bigint") + 1
        field_count = F.array_size(split_fields(line))
        return F.struct(
            line_no.alias("line_no"), line.alias("line"), field_count.alias("found")
        )

    def add_error_flags(line: Column) -> Column:
        error_flags = (
            flag.alias(name)
            for name, flag in _build_line_error_flags(
                line["found"], header_width
            ).items()
        )
        return F.struct(
            line["line_no"].alias("line_no"), line["line"].alias("line"), *error_flags
        )

    lines = F.transform(split_lines(text), build_line_struct)
    return F.transform(
        F.filter(lines, lambda x: _is_data_line(x["line_no"], x["line"])),
        add_error_flags,
    )


def parse_headers(files_df: DataFrame, feed: FeedSchema) -> DataFrame:
    """Parse each file's ``header`` (null for an empty file) and add status and layout columns.

    The layout columns are ``width`` (the field count), ``places`` (the indices of the required
    columns), and ``days`` and ``day_places`` (the dates and indices of the date columns).
    """
    header_names = F.col("_names")
    required_names = list(feed.columns)
    day_indices = F.array().cast("array<int>")
    if feed.has_days:
        extra_indices = F.transform(
            header_names, lambda name, index: F.when(~name.isin(required_names), index)
        )
        day_indices = F.array_compact(extra_indices)
    header_width = F.zeroifnull(F.array_size(header_names))
    required_indices = [
        F.array_position(header_names, name).cast("int") - 1 for name in required_names
    ]
    days = F.transform(
        "day_places",
        lambda index: parse_date_lenient(header_names[index], feed.date_format),
    )
    layout_df = (
        files_df.withColumn("_names", split_fields(F.col("header")))
        .withColumns(
            {
                "width": header_width,
                "places": F.array(*required_indices),
                "day_places": day_indices,
            }
        )
        .withColumn("days", days)
    )
    error_status = first_matching_condition(
        empty=F.col("header").isNull(),
        missing_column=header_names.isNull() | F.array_contains("places", -1),
        repeated_column=_has_duplicates(header_names)
        | _has_duplicates(F.array_compact("days")),
        bad_date_header=F.exists("days", F.isnull),
    )
    return with_computed_once(
        layout_df, "status", F.coalesce(error_status, F.lit(STATUS_OK))
    ).drop("_names")


def _is_data_line(line_no: Column, line: Column) -> Column:
    return (line_no > 1) & (line != "")


def _build_line_error_flags(
    field_count: Column, header_width: Column
) -> dict[str, Column]:
    """Flag a line as malformed or short. A null ``field_count`` indicates invalid quoting."""
    return {
        "malformed": field_count.isNull() | (field_count > header_width),
        "short": field_count.isNotNull() & (field_count < header_width),
    }


def _has_duplicates(values: Column) -> Column:
    return F.array_size(F.array_distinct(values)) < F.array_size(values)
