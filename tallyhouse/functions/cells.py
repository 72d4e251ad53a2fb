"""Missing-value detection and number parsing. Bad input yields false or null and never raises."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.constants import is_in_strings

# Missing-value placeholders written by data providers and their spreadsheet software.
MISSING_TOKENS = (
    "",
    " ",
    "n/a",
    "N/a",
    "n/A",
    "N/A",
    "NA",
    "na",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Up to 18 digits always fit in a 64-bit integer.
_DIGITS = r"\A[0-9]{1,18}\z"
_WHOLE_NUMBER = r"\A *[+-]?[0-9]{1,18}(?:\.0+)? *\z"


def get_missing_tokens(column_name: str) -> tuple[str, ...]:
    """Return the missing-value tokens for a feed column. NA is a valid country code (Namibia)."""
    if column_name == "country_code":
        return tuple(token for token in MISSING_TOKENS if token != "NA")
    return MISSING_TOKENS


def is_missing(column: str, tokens: Sequence[str] | None = None) -> Column:
    """Check whether the column is null or equals one of ``tokens`` (default: the feed tokens)."""
    return F.isnull(column) | is_in_strings(
        column, tokens or get_missing_tokens(column)
    )


def null_if_missing(column: str, tokens: Sequence[str] | None = None) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return F.when(~is_missing(column, tokens), F.col(column))


def is_digits(cell: Column) -> Column:
    """Check whether the cell has only ASCII digits (no sign, point or space). Never null."""
    return cell.isNotNull() & cell.rlike(_DIGITS)


def parse_digits(cell: Column) -> Column:
    """Parse a digits-only cell as a bigint, returning null for anything else."""
    return F.when(is_digits(cell), cell.try_cast("bigint"))


def whole_number(cell: Column) -> Column:
    """Parse an integer such as ``7``, ``-2``, `` +3 `` or ``1.0``, returning null if invalid."""
    value = F.substring_index(cell, ".", 1).try_cast("bigint")
    # Fast path: most daily counts are zero, and an equality check is far cheaper than a regex.
    return F.when(cell == "0", 0).when(cell.rlike(_WHOLE_NUMBER), value)


def is_valid_count(number: Column) -> Column:
    """Check whether a number is non-negative and fits the warehouse's INT type. Never null."""
    return number.isNotNull() & number.between(0, INT_MAX)
