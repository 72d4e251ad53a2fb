"""The municipal sheet in wide format: ``line_no``, five label columns and one column per day."""

from datetime import date

from pyspark.sql import Column, DataFrame

from tallyhouse.defaults import DATE_FORMAT
from tallyhouse.functions.constants import constant_array
from tallyhouse.functions.dates import DateFormats, parse_date_text
from tallyhouse.operators.reshape import pack_columns
from tallyhouse.sources.feeds import LABEL_COLUMNS


def get_day_columns(
    sheet_df: DataFrame, year: int | None = None, fmt: DateFormats = DATE_FORMAT
) -> dict[date, str]:
    """Map dates to column names (in ``fmt`` or like ``d_1_5_2021``), optionally for one year.

    Raises ``ValueError`` on a duplicate date or a column that is neither a label nor a date. Either
    means the schema has changed, and guessing would assign counts to the wrong dates.
    """
    columns: dict[date, str] = {}
    for name in sheet_df.columns:
        if name in ("line_no", *LABEL_COLUMNS):
            continue
        day = _parse_column_date(name, fmt)
        if day in columns:
            raise ValueError(
                f"the columns {columns[day]!r} and {name!r} are the same day"
            )
        columns[day] = name
    return {day: columns[day] for day in sorted(columns) if year in (None, day.year)}


def pack_day_columns(
    sheet_df: DataFrame, year: int | None = None, fmt: DateFormats = DATE_FORMAT
) -> DataFrame:
    """Pack the sheet's day columns into the array column ``cells``.

    If ``year`` is given, the columns of other years are not read.
    """
    cells = pack_columns(get_day_columns(sheet_df, year, fmt).values()).cast(
        "array<string>"
    )
    return sheet_df.select("line_no", *LABEL_COLUMNS, cells.alias("cells"))


def build_days_array(
    sheet_df: DataFrame, year: int | None = None, fmt: DateFormats = DATE_FORMAT
) -> Column:
    """Return the dates for ``pack_day_columns`` cells as a constant, since all rows share them."""
    return constant_array(get_day_columns(sheet_df, year, fmt), "date")


def _parse_column_date(column: str, fmt: DateFormats) -> date:
    has_day_prefix = column.startswith("d_")
    if day := parse_date_text(
        column.removeprefix("d_"), "M_d_yyyy" if has_day_prefix else fmt
    ):
        return day
    raise ValueError(f"the column {column!r} is neither a label nor a day")
