"""Validation and normalization of department and municipality names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.cells import is_missing

MAX_NAME_LENGTH = 50

# Spanish letters with diacritics and their ASCII equivalents.
_ACCENTED_LETTERS = "áéíóúüñ"
_UNACCENTED_LETTERS = "aeiouun"

_WHITE_SPACE = r"\p{IsWhite_Space}"

NAME_PATTERN = (
    f"[A-Za-z0-9{_ACCENTED_LETTERS}{_ACCENTED_LETTERS.upper()}{_WHITE_SPACE}]+"
)


def is_valid_name(column: str) -> Column:
    """Check whether the value is present and has only Spanish letters, digits and whitespace."""
    return ~is_missing(column) & F.col(column).rlike(rf"\A{NAME_PATTERN}\z")


def normalize_name(name: Column) -> Column:
    """Lowercase a name and remove accents and whitespace so spelling variants compare equal."""
    unaccented = F.translate(F.lower(name), _ACCENTED_LETTERS, _UNACCENTED_LETTERS)
    return F.regexp_replace(unaccented, _WHITE_SPACE, "")
