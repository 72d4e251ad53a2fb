"""Timeliness and completeness metrics for death reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.constants import constant_array
from tallyhouse.functions.dates import hours_between, month_start
from tallyhouse.plans.register.records import CODE, get_current_departments
from tallyhouse.plans.reports.counts import (
    CODE_DATE_KEY,
    compute_count_deltas,
    is_usable,
)
from tallyhouse.sinks.store import TableStore, Table

DAILY_SKETCHES = Table("reporting_sketches", {"fecha": "date", "sketch": "binary"})

# 2**14 registers take about 8 kB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1000
_UNKNOWN_DEPARTMENT = -1


def compute_totals_as_of(reports: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute monthly municipality-day and death totals from reports received before each cutoff."""
    daily_deltas = (
        compute_count_deltas(reports, F.col("received_at").cast("date"))
        .groupBy("arrived", month_start("fecha").alias("death_month"))
        .agg(
            F.count_if("is_first").alias("new_counts"), F.sum("change").alias("change")
        )
    )
    return (
        daily_deltas.withColumn("known_on", F.explode(constant_array(cutoffs, "date")))
        .filter(F.col("arrived") < F.col("known_on"))
        .groupBy("known_on", "death_month")
        .agg(F.sum("new_counts").alias("n_counts"), F.sum("change").alias("muertes"))
    )


def update_daily_sketches(reports: DataFrame, store: TableStore) -> None:
    """Merge reporting municipalities into the stored daily HLL sketches. This is idempotent."""
    sketches = (
        reports.filter(is_usable())
        .groupBy("fecha")
        .agg(F.hll_sketch_agg(CODE, _HLL_LG_CONFIG_K).alias("sketch"))
        .unionByName(store.read(DAILY_SKETCHES))
    )
    with store.transaction():
        merged = sketches.groupBy("fecha").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
        store.replace(DAILY_SKETCHES, merged)


def estimate_reporting_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reporting municipalities per period using only the daily sketches."""
    day = F.col("fecha")
    period_starts = {
        "day": day,
        **{grain: F.trunc(day, grain) for grain in ("week", "month", "year")},
    }
    period_map = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select(F.explode(period_map).alias("grain", "period_start"), "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "approx_municipalities"
            )
        )
    )


def compute_delay_quantiles(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Estimate quantiles of hours from start of day to first report, per department and month."""
    first_arrivals = (
        reports.filter(is_usable())
        .groupBy(*CODE_DATE_KEY)
        .agg(F.min("received_at").alias("first"))
    )
    with_department = first_arrivals.join(
        get_current_departments(records).hinted(), CODE, "left"
    )
    delay_hours = hours_between(F.col("fecha"), F.col("first"))
    quantiles = F.percentile_approx(
        delay_hours, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_department.fillna({"codigo_departamento": _UNKNOWN_DEPARTMENT})
        .groupBy("codigo_departamento", month_start("fecha").alias("death_month"))
        .agg(F.count("*").alias("n_delays"), quantiles.alias("quantiles"))
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(_QUANTILES)})
        .drop("quantiles")
    )
