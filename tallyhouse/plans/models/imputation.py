"""Impute the blank and invalid cells in one year of the sheet.

Each cell is modelled as a municipality factor times a day factor, constrained to preserve every
municipality's and every day's total over the observed cells. Given the day factors, a municipality's
factor follows from its own row, so only the day factors (at most 366) are fitted. The fit uses
Newton's method with one pass over the data per iteration.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import is_valid_count
from tallyhouse.functions.constants import constant_array
from tallyhouse.plans.municipal.cleaning import PLACE_KEY
from tallyhouse.scratch import checkpoint

_LOG = logging.getLogger(__name__)

_MAX_DAYS_PER_YEAR = 366
# The fit has converged when the relative error of every daily total is within this tolerance.
_TOLERANCE = 1e-11
# A damped step can increase the residual, so stop only after several steps without improvement.
_MAX_STALLED_ITERATIONS = 5
_MIN_CURVATURE = 1e-13


def impute_missing(lines: DataFrame, days: Column) -> DataFrame:
    """Estimate each cell without a valid count in one year of ``clean_lines`` output.

    Days with no observations in any municipality are excluded.
    """
    missing_days = F.transform(
        "cells", lambda cell, day: F.when(~is_valid_count(cell), day)
    )
    places = checkpoint(
        lines.select(
            *PLACE_KEY, "cells", F.array_compact(missing_days).alias("lacking")
        )
    )
    cells = places.select(F.posexplode("cells").alias("day", "deaths"))
    day_totals = dict(
        cells.filter(is_valid_count(cells.deaths))
        .groupBy("day")
        .sum("deaths")
        .collect()
    )
    totals = np.array(
        [day_totals.get(day, 0) for day in range(_MAX_DAYS_PER_YEAR)], dtype=float
    )

    places = places.withColumn("total", _sum_over_observed(F.col("cells")))
    day_factors = constant_array(_fit_day_factors(places, totals).tolist(), "double")
    place_factor = F.when(
        F.col("total") > 0, F.col("total") / _sum_over_observed(day_factors)
    ).otherwise(0.0)
    days_to_impute = F.array_intersect(constant_array(day_totals, "int"), "lacking")
    return (
        places.filter(F.array_size("lacking").between(1, F.array_size("cells") - 1))
        .withColumn("level", place_factor)
        .withColumn("day", F.explode(days_to_impute))
        .select(
            *PLACE_KEY,
            days[F.col("day")].alias("fecha"),
            (F.col("level") * day_factors[F.col("day")]).alias("estimated_deaths"),
        )
    )


def _sum_over_observed(daily_values: Column) -> Column:
    """Sum an array's values over the days on which the line has a valid count."""
    values = F.zip_with(
        "cells", daily_values, lambda cell, value: F.when(is_valid_count(cell), value)
    )
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0)))


def _fit_day_factors(places: DataFrame, totals: np.ndarray) -> np.ndarray:
    active = totals > 0
    if not active.any():
        return totals
    # Municipalities with the same missing days can be aggregated without changing the fit.
    patterns = places.groupBy("lacking").agg(F.sum("total").alias("total"))
    patterns = checkpoint(patterns.filter("total > 0"))
    factors = totals / totals.sum()
    best_residual = math.inf
    best_factors = factors
    n_stalled = 0
    while n_stalled < _MAX_STALLED_ITERATIONS:
        cross_products = _compute_day_cross_products(patterns, factors)[
            np.ix_(active, active)
        ]
        residuals = np.abs(np.log(cross_products.sum(axis=1) / totals[active]))
        if residuals.max() <= _TOLERANCE:
            return factors
        n_stalled += 1
        if residuals.sum() < best_residual:
            best_residual = residuals.sum()
            best_factors = factors.copy()
            n_stalled = 0
        step = _newton_step(cross_products, totals[active])
        step_size = np.ptp(step)
        # Damping large steps this way makes the method converge from any starting point.
        factors[active] *= np.exp(
            step * (np.log1p(step_size) / step_size if step_size else 1)
        )
    _LOG.warning(
        "the day totals come no closer than %.2g; using the closest factors",
        best_residual,
    )
    return best_factors


def _newton_step(cross_products: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the update to the log factors that matches the daily totals to first order."""
    fitted = cross_products.sum(axis=1)
    scale = np.sqrt(totals)
    hessian = (np.diag(fitted) - cross_products) / np.outer(scale, scale)
    # The fit is invariant to uniformly scaling the factors of connected days; skip that null space.
    eigvals, eigvecs = np.linalg.eigh(hessian)
    eigvals, eigvecs = (
        eigvals[eigvals > _MIN_CURVATURE],
        eigvecs[:, eigvals > _MIN_CURVATURE],
    )
    return eigvecs @ (eigvecs.T @ ((totals - fitted) / scale) / eigvals) / scale


def _compute_day_cross_products(patterns: DataFrame, factors: np.ndarray) -> np.ndarray:
    """For each pair of days, sum total deaths times both days' shares over all municipalities."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((_MAX_DAYS_PER_YEAR, _MAX_DAYS_PER_YEAR))
        for batch in batches:
            missing_days = batch["lacking"]
            shares = np.tile(factors, (batch.num_rows, 1))
            shares[
                missing_days.value_parent_indices().to_numpy(),
                missing_days.flatten().to_numpy(),
            ] = 0
            shares /= shares.sum(axis=1, keepdims=True)
            matrix += (shares.T * batch["total"].to_numpy()) @ shares
        flat_indices = np.flatnonzero(np.triu(matrix))
        yield pa.record_batch(
            {"entry": flat_indices, "value": matrix.flat[flat_indices]}
        )

    partial_sums = patterns.mapInArrow(
        aggregate_partition, "entry bigint, value double"
    )
    flat_indices, values = partial_sums.groupBy("entry").sum("value").toArrow().columns
    upper = np.zeros((_MAX_DAYS_PER_YEAR, _MAX_DAYS_PER_YEAR))
    upper.flat[flat_indices.to_numpy()] = values.to_numpy()
    return upper + np.triu(upper, 1).T
