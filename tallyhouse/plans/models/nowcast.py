"""Nowcast the final death counts of the last two weeks before all reports have arrived.

Mature days are used to estimate completeness: the share of a day's deaths reported within a given
delay. It varies by region (``side``) and, since reporting drops at weekends, by weekday. The
prediction for a recent day is its known count plus its unreported share of the daily level
estimated from that day and its neighbours.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.defaults import CAPITAL_CODE
from tallyhouse.functions.dates import calendar_window
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.register.records import CODE, get_current_departments
from tallyhouse.plans.reports.counts import compute_count_deltas
from tallyhouse.scratch import checkpoint

_RECENT_DAYS = 14
# Each cutoff's model is trained on all dates at least this many days before the cutoff.
_MATURITY_DAYS = 28
_NEIGHBOUR_DAYS = 4


def nowcast(
    reports: DataFrame, records: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return known, final and predicted deaths per cutoff, region and recent day.

    Predictions use only reports received before their cutoff.
    """
    deltas = checkpoint(_aggregate_deltas_by_arrival(reports, records))
    cutoff_deltas = deltas.withColumn(
        "known_on", F.explode(F.lit(list(cutoffs)))
    ).withColumns(
        {
            "age": F.datediff("known_on", "fecha"),
            "known": F.when(
                F.col("arrived") < F.col("known_on"), F.col("change")
            ).otherwise(0),
        }
    )
    days = _compute_recent_totals(cutoff_deltas, cutoffs).withColumn(
        "weekday", F.weekday("fecha")
    )
    # Treat a day as fully reported when there is no history to estimate its completeness from.
    days = days.join(
        _estimate_completeness(cutoff_deltas),
        ["known_on", "side", "weekday", "age"],
        "left",
    ).fillna({"share": 1.0})
    neighbour_window = calendar_window(["known_on", "side"], "fecha").rangeBetween(
        -_NEIGHBOUR_DAYS, _NEIGHBOUR_DAYS
    )
    daily_level = F.try_divide(
        F.sum("known_deaths").over(neighbour_window),
        F.sum("share").over(neighbour_window),
    )
    predicted = F.col("known_deaths") + (1 - F.col("share")) * F.coalesce(
        daily_level, F.lit(0.0)
    )
    return days.withColumn("predicted_deaths", predicted).select(
        "known_on", "side", "fecha", "known_deaths", "final_deaths", "predicted_deaths"
    )


def _aggregate_deltas_by_arrival(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Sum the count deltas by region, date of death and arrival date."""
    deltas = compute_count_deltas(reports, F.col("received_at").cast("date"))
    region = F.when(F.col("codigo_departamento") == CAPITAL_CODE, "capital").otherwise(
        "interior"
    )
    return (
        lookup(deltas, get_current_departments(records), [CODE])
        .groupBy(region.alias("side"), "fecha", "arrived")
        .agg(F.sum("change").alias("change"))
    )


def _compute_recent_totals(
    cutoff_deltas: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute known and final deaths for each recent day, zero-filling days without reports."""
    zero_rows = (
        cutoff_deltas.sparkSession.range(1)
        .select(F.explode(F.lit(list(cutoffs))).alias("known_on"))
        .withColumn("side", F.explode(F.lit(["capital", "interior"])))
        .withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(_RECENT_DAYS))))
        .withColumns({"known": F.lit(0), "change": F.lit(0)})
    )
    return (
        cutoff_deltas.filter(F.col("age").between(1, _RECENT_DAYS))
        .select(*zero_rows.columns)
        .union(zero_rows)
        .groupBy("known_on", "side", "age")
        .agg(
            F.sum("known").alias("known_deaths"), F.sum("change").alias("final_deaths")
        )
        .withColumn("fecha", F.date_sub("known_on", "age"))
    )


def _estimate_completeness(cutoff_deltas: DataFrame) -> DataFrame:
    """Estimate from mature days the share of deaths reported before a day is ``age`` days old."""
    mature_deltas = cutoff_deltas.filter(F.col("age") >= _MATURITY_DAYS)
    deltas_by_age = mature_deltas.withColumn(
        "age", F.explode(F.sequence(F.lit(1), F.lit(_RECENT_DAYS)))
    )
    known_at_age = F.when(
        F.datediff("arrived", "fecha") < F.col("age"), F.col("known")
    ).otherwise(0)
    shares = deltas_by_age.groupBy(
        "known_on", "side", F.weekday("fecha").alias("weekday"), "age"
    ).agg(F.try_divide(F.sum(known_at_age), F.sum("known")).alias("share"))
    return shares.withColumn("share", F.least("share", F.lit(1.0)))
