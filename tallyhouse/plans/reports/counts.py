"""Validate reports and derive each municipality's daily count from its latest report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cells import is_valid_count
from tallyhouse.functions.conditions import any_of
from tallyhouse.functions.dates import calendar_window
from tallyhouse.functions.rates import per_100k
from tallyhouse.operators.aggregates import keep_last
from tallyhouse.operators.constraints import (
    check_domain,
    check_foreign_key,
    check_not_null,
)
from tallyhouse.operators.series import as_of_join
from tallyhouse.plans.register.records import (
    CODE,
    get_registered_codes,
    filter_usable_records,
)
from tallyhouse.sinks.merge import MergedTable, merge_into
from tallyhouse.sinks.store import TableStore, partition_by_month

CODE_DATE_KEY = (CODE, "fecha")
REPORT_ORDER = ("received_at", "report_id")

DEATH_COUNTS = MergedTable(
    "death_counts",
    {
        CODE: "bigint",
        "fecha": "date",
        "muertes": "int",
        "report_id": "bigint",
        "received_at": "timestamp_ntz",
    },
    partition_by_month("fecha"),
    keys=CODE_DATE_KEY,
    order=REPORT_ORDER,
)


def is_usable() -> Column:
    """Check that a report has a code, a date and a count in the warehouse's range. Never null."""
    return (
        F.col(CODE).isNotNull()
        & F.col("fecha").isNotNull()
        & is_valid_count(F.col("muertes"))
    )


def get_latest_counts(reports: DataFrame) -> DataFrame:
    """Return the count from the latest usable report for each municipality and date."""
    return keep_last(reports.filter(is_usable()), CODE_DATE_KEY, REPORT_ORDER).drop(
        *REPORT_ORDER
    )


def compute_count_deltas(reports: DataFrame, arrival_period: Column) -> DataFrame:
    """Compute the change in each municipality's daily count per arrival period.

    ``arrival_period`` identifies the period by a date. Summing ``change`` through a period gives
    the count as of that period, so totals for many cutoffs need only one pass over the reports.
    """
    usable_reports = reports.filter(is_usable()).withColumn("arrived", arrival_period)
    latest_per_period = keep_last(
        usable_reports, [*CODE_DATE_KEY, "arrived"], REPORT_ORDER
    )
    previous_count = F.lag("muertes").over(
        Window.partitionBy(*CODE_DATE_KEY).orderBy("arrived")
    )
    return latest_per_period.select(
        *CODE_DATE_KEY,
        "arrived",
        (F.col("muertes") - F.coalesce(previous_count, F.lit(0))).alias("change"),
        previous_count.isNull().alias("is_first"),
    )


def upsert_reports(reports: DataFrame, store: TableStore) -> None:
    """Upsert reports into the counts table. An older report never overwrites a newer one."""
    with store.transaction():
        merge_into(store, DEATH_COUNTS, reports.filter(is_usable()))


def check_reports(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Return distinct reports that violate a fact table constraint, with ``copies`` and flags."""
    flags = ["has_null", "negative", "out_of_range", "no_parent"]
    df = check_not_null(reports, [*CODE_DATE_KEY, "muertes"])
    df = df.withColumn("negative", any_of([F.col("muertes") < 0]))
    df = check_domain(df, {}, [CODE, "muertes"])
    df = check_foreign_key(df, get_registered_codes(records))
    violations = df.filter(any_of(map(F.col, flags)))
    deduplicated = violations.groupBy("report_id", CODE, *flags).agg(
        F.count("*").alias("copies")
    )
    return deduplicated.select("report_id", CODE, "copies", *flags)


def join_effective_records(reports: DataFrame, records: DataFrame) -> DataFrame:
    """As-of join each usable report to the register record in effect at its arrival time."""
    events = reports.filter(is_usable()).select(
        "report_id", CODE, "received_at", "muertes"
    )
    usable_records = filter_usable_records(records).drop("nombre_municipio")
    versions = keep_last(usable_records, [CODE, "received_at"], ["record_id"])
    joined = as_of_join(events.distinct(), versions, [CODE], "received_at", "report_id")
    rate = per_100k(F.col("muertes"), F.col("poblacion"))
    return joined.withColumn("deaths_per_100k", rate).select(
        "report_id",
        CODE,
        "record_id",
        "codigo_departamento",
        "poblacion",
        "deaths_per_100k",
    )


def detect_spikes(
    reports: DataFrame, min_deaths: int = 5, factor: int = 4
) -> DataFrame:
    """Find days above ``factor`` times the prior 28-day mean, counting unreported days as 0."""
    trailing_window = calendar_window([CODE], "fecha").rangeBetween(-28, -1)
    daily_counts = get_latest_counts(reports).withColumn(
        "previous_28d", F.coalesce(F.sum("muertes").over(trailing_window), F.lit(0))
    )
    deaths = F.col("muertes")
    return daily_counts.filter(
        (deaths >= min_deaths) & (deaths * 28 > F.col("previous_28d") * factor)
    )
