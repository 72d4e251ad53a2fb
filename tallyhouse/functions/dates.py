"""Feed date parsing and date arithmetic that is independent of the session time zone."""

import re
from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.defaults import DATE_FORMAT

ISO_FORMAT = "yyyy-MM-dd"

# A single format, or several to try in order.
DateFormats = str | Sequence[str]

# Regex for each format field. yyyy covers 1900 to 2199, and yy covers 2000 to 2099.
_FIELDS = {
    "yyyy": "(?:19|20|21)[0-9]{2}",
    "yy": "[0-9]{2}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


class DateLayout(NamedTuple):
    """A parsed date format: its regex, century prefix and capture group indices."""

    pattern: str
    century: str
    year: int
    month: int
    day: int


def parse_date_formats(fmt: DateFormats) -> list[DateLayout]:
    """Parse formats consisting of a year, month and day, such as ``dd.MM.yy`` or ``yyyyMMdd``."""
    layouts = []
    for text in [fmt] if isinstance(fmt, str) else fmt or [""]:
        parts = re.split("(y+|M+|d+|[A-Za-z])", text)
        field_types = [field[0] if field in _FIELDS else "?" for field in parts[1::2]]
        if sorted(field_types) != ["M", "d", "y"]:
            raise ValueError(
                f"date_format {text!r} needs a year, month and day of {[*_FIELDS]}"
            )
        pattern = "".join(
            f"({_FIELDS[p]})" if p in _FIELDS else re.escape(p) for p in parts
        )
        groups = (field_types.index(field_type) + 1 for field_type in "yMd")
        layouts.append(DateLayout(pattern, "20" if "yy" in parts else "", *groups))
    return layouts


def parse_date_lenient(cell: Column, fmt: DateFormats = DATE_FORMAT) -> Column:
    """Parse the entire cell as a date, returning null for non-matching text or invalid dates."""
    candidates = []
    for pattern, century, year, month, day in parse_date_formats(fmt):
        # Non-matching text falls through to the second alternative, leaving the groups empty.
        regex = rf"\A(?:{pattern}\z|(?s:.*))"
        no_match = F.lit(f"{century}--")
        normalized = F.regexp_replace(cell, regex, f"{century}${year}-${month}-${day}")
        candidates.append(F.nullif(normalized, no_match).try_cast("date"))
    return F.coalesce(*candidates)


def parse_date_strict(cell: Column, fmt: DateFormats = DATE_FORMAT) -> Column:
    """Like ``parse_date_lenient``, but fail the job if a non-null value cannot be parsed."""
    parse_error = F.raise_error(F.concat(F.lit(f"not a {fmt} date: "), cell))
    return F.coalesce(
        parse_date_lenient(cell, fmt), F.when(cell.isNotNull(), parse_error)
    )


def parse_date_text(text: str, fmt: DateFormats = DATE_FORMAT) -> date | None:
    """Like ``parse_date_lenient``, but for a Python string such as a column name."""
    for pattern, century, year, month, day in parse_date_formats(fmt):
        if match := re.fullmatch(pattern, text):
            with suppress(ValueError):
                return date(
                    int(century + match[year]), int(match[month]), int(match[day])
                )
    return None


def format_date(date_col: Column, fmt: str = ISO_FORMAT) -> Column:
    """Format a date using any Spark datetime pattern."""
    return F.date_format(date_col, fmt)


def in_year(date_col: Column, year: int) -> Column:
    """Check whether a date falls in ``year``, using a range to allow predicate pushdown."""
    return date_col.between(date(year, 1, 1), date(year, 12, 31))


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_starts(start: str, end: str) -> list[date]:
    """Return the first day of each month from ``start`` to ``end`` (yyyy-MM), inclusive."""
    return np.arange(np.datetime64(start, "M"), np.datetime64(end, "M") + 1).tolist()


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two dates or timezone-naive timestamps."""
    elapsed = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return elapsed.cast("decimal(20, 6)").cast("double") / 3600


def calendar_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    """Build a window over a daily series where ``rangeBetween`` counts calendar days, not rows.

    A series has one row per key and date, so partition size is bounded by the date range.
    """
    return Window.partitionBy(*keys).orderBy(F.unix_date(date_col))
