"""Row filters that go beyond a single comparison."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import is_digits
from tallyhouse.functions.conditions import all_of
from tallyhouse.functions.dates import in_year


def filter_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Keep rows whose date falls in ``year``. The predicate is pushed down to the scan."""
    return df.filter(in_year(F.col(column), year))


def filter_digits(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where all the given string columns contain only digits."""
    return df.filter(all_of(is_digits(F.col(name)) for name in columns))


def filter_regex(df: DataFrame, columns: Iterable[str], pattern: str) -> DataFrame:
    """Keep rows where all the given string columns fully match ``pattern``."""
    return df.filter(
        all_of(F.col(name).rlike(rf"\A(?:{pattern})\z") for name in columns)
    )


def split_by_predicate(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Return the matching and non-matching rows. A null condition counts as non-matching."""
    is_match = condition.eqNullSafe(True)
    return df.filter(is_match), df.filter(~is_match)
