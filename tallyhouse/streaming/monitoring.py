"""Monitor the arrival of death reports. Duplicates are counted, since they are also traffic."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.register.records import CODE
from tallyhouse.plans.reports.counts import is_usable
from tallyhouse.session import session_settings
from tallyhouse.sinks.merge import MergedTable, merge_into
from tallyhouse.sinks.store import TableStore, Table, partition_by_month
from tallyhouse.streaming.sink import stream_to_store

ARRIVAL_WINDOWS = MergedTable(
    "arrival_windows",
    {
        "window_start": "timestamp_ntz",
        "n_rows": "bigint",
        "n_unusable": "bigint",
        "n_late": "bigint",
        "max_delay_days": "int",
    },
    keys=["window_start"],
    # A window's row count only increases, so the version with the highest count is the latest.
    order=["n_rows"],
)
REPORTING_SESSIONS = Table(
    "reporting_spells",
    {
        CODE: "bigint",
        "spell_start": "timestamp_ntz",
        "spell_end": "timestamp_ntz",
        "n_rows": "bigint",
    },
    partition_by_month("spell_end"),
)

LATE_AFTER_DAYS = 7
SESSION_GAP = timedelta(days=14)
_STATE_PARTITIONS = 8


def monitor_arrivals(
    reports_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Track report volume, unusable reports and lateness in 24-hour windows sliding by 6 hours."""
    delay_days = F.when(
        is_usable(), F.datediff(F.col("received_at").cast("date"), "fecha")
    )
    windowed_df = reports_df.groupBy(
        F.window("received_at", "24 hours", "6 hours")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_usable()).alias("n_unusable"),
        F.count_if(delay_days > LATE_AFTER_DAYS).alias("n_late"),
        F.max(delay_days).alias("max_delay_days"),
    )
    updates_df = windowed_df.withColumn("window_start", F.col("window.start"))
    process_batch = partial(merge_into, store, ARRIVAL_WINDOWS)
    # A query's settings are fixed at startup. Its state is four rows per day regardless of volume.
    with session_settings(
        store.spark, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    ):
        return stream_to_store(updates_df, store, process_batch, interval, "update")


def track_reporting_sessions(
    reports_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Sessionize reports by municipality, starting a new session after a gap of over 14 days.

    A late report can merge two sessions. Sessions that ended too long before a micro-batch's
    earliest report to be merged with it are not reread.
    """

    def process_batch(batch_df: DataFrame) -> None:
        cutoff_df = batch_df.agg(
            (F.min("received_at") - F.lit(SESSION_GAP)).alias("spell_end")
        )
        first_month = min(
            REPORTING_SESSIONS.partitioning.values_in(cutoff_df.dropna()), default=None
        )
        if first_month is None:
            return
        months = {
            month
            for month in store.partitions(REPORTING_SESSIONS)
            if month >= first_month
        }
        sessions_df = _build_partial_sessions(batch_df).unionByName(
            store.read(REPORTING_SESSIONS, months)
        )
        store.replace(REPORTING_SESSIONS, _merge_sessions(sessions_df), months)

    return stream_to_store(
        reports_df.select(CODE, "received_at").dropna(), store, process_batch, interval
    )


def _build_partial_sessions(reports_df: DataFrame) -> DataFrame:
    """Pre-aggregate reports by municipality and 14-day bucket, which never spans two sessions.

    This limits skew: even the busiest municipality has at most one row per bucket.
    """
    bucket = F.floor(F.unix_date(F.col("received_at").cast("date")) / SESSION_GAP.days)
    sessions_df = reports_df.groupBy(CODE, bucket).agg(
        F.min("received_at").alias("spell_start"),
        F.max("received_at").alias("spell_end"),
        F.count("*").alias("n_rows"),
    )
    return REPORTING_SESSIONS.conform(sessions_df)


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    window = Window.partitionBy(CODE).orderBy("spell_start")
    max_previous_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("spell_start") > max_previous_end + F.lit(SESSION_GAP)
    return (
        sessions_df.withColumn("after_silence", is_new_session)
        .withColumn("spell_no", F.count_if("after_silence").over(window))
        .groupBy(CODE, "spell_no")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
