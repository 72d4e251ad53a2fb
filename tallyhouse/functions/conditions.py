"""Helpers for combining row-level predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating null as false."""
    return F.coalesce(reduce(operator.or_, conditions, F.lit(False)), F.lit(False))


def first_matching_condition(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
