"""Measures shared across reports."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.defaults import CAPITAL_CODE

EXACT_DECIMAL_TYPE = "decimal(38,0)"

_LIMB_BITS = 21


def per_100k(deaths: Column, population: Column) -> Column:
    """Return deaths per 100,000 people, or null if the population is null or zero."""
    return F.try_divide(deaths * 100_000.0, population)


def exact_sum(value: Column) -> Column:
    """Sum 64-bit integers into a decimal to avoid overflow.

    Decimal aggregation is slow, so three limbs are summed as integers and combined at the end.
    """
    base = 2**_LIMB_BITS
    total = F.sum(F.shiftright(value.cast("bigint"), 2 * _LIMB_BITS)).cast(
        EXACT_DECIMAL_TYPE
    )
    for shift in (_LIMB_BITS, 0):
        total = total * base + F.sum(F.shiftright(value, shift).bitwiseAND(base - 1))
    return total


def sum_by_region(
    measure: str,
    capital_code: int = CAPITAL_CODE,
    agg_func: Callable[[Column], Column] = F.sum,
) -> list[Column]:
    """Build the ``<measure>_capital`` and ``<measure>_interior`` aggregates.

    A region with no rows yields null, to distinguish missing data from zero deaths.
    """
    in_capital = F.col("codigo_departamento") == capital_code
    return [
        agg_func(F.when(in_capital, F.col(measure))).alias(f"{measure}_capital"),
        agg_func(F.when(~in_capital, F.col(measure))).alias(f"{measure}_interior"),
    ]
