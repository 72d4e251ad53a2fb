"""Run the end-to-end load job from a settings file and two folders of CSV files."""

import logging
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.batches import build_load_report
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.deliveries.audit import quarantine_unreadable
from tallyhouse.plans.municipal.cleaning import clean_overlapping_lines
from tallyhouse.plans.warehouse.databases import copy_to_database, load_live
from tallyhouse.plans.warehouse.load import Load
from tallyhouse.plans.warehouse.star import offers_from_lines
from tallyhouse.plans.warehouse.tables import TABLES, TableInputs
from tallyhouse.rules import CleaningRules
from tallyhouse.scratch import checkpoint
from tallyhouse.settings import JobSettings
from tallyhouse.sinks.store import TableStore, Table, refresh_table
from tallyhouse.sources.csv_files import read_folder
from tallyhouse.sources.deliveries import STATUS_OK, Delivery
from tallyhouse.sources.feeds import MUNICIPAL, NATIONAL

_LOG = logging.getLogger(__name__)


def run_job(spark: SparkSession, job: JobSettings) -> DataFrame:
    """Run the configured load and return its batch report.

    Rejected files and malformed lines are logged and quarantined in ``<target>/unreadable``.
    """
    if job.live_database:
        inputs = _stage_job_inputs(spark, job)
        load_id = job.load.load_id or uuid.uuid4().hex
        log = load_live(spark, inputs, job.live_database, load_id, job.load.batch_size)
        stored_log = refresh_table(
            log, job.load.target, Table.like(log, "live_batch_log")
        )
        return build_load_report(stored_log, [table.name for table in TABLES])
    load = Load.start(spark, job.load, lambda: _stage_job_inputs(spark, job)).finish()
    if job.database:
        copy_to_database(load.warehouse, job.database, job.load.batch_size)
    return load.report()


def stage_deliveries(
    national: Delivery, municipal: Delivery, rules: CleaningRules
) -> TableInputs:
    """Clean each feed across its files, keeping the earliest duplicate, and build table inputs."""
    lines = checkpoint(_combine_file_records(municipal))
    lines = checkpoint(
        clean_overlapping_lines(lines, rules.year, rules.department_codes)
    )
    return offers_from_lines(
        _combine_file_records(national), lines, F.col("days"), rules
    )


def _stage_job_inputs(spark: SparkSession, job: JobSettings) -> TableInputs:
    municipal_feed = replace(MUNICIPAL, date_format=job.load.date_format)
    sources = [(job.national_folder, NATIONAL), (job.municipal_folder, municipal_feed)]
    national, municipal = run_in_parallel(
        spark, lambda source: read_folder(spark, *source), sources
    )
    # From the global feed, the load needs only one country and the report needs malformed lines.
    national = national.narrowed_to("country_code", job.load.country)
    for delivery in (national, municipal):
        if delivery.files.filter(F.col("status") == STATUS_OK).isEmpty():
            _LOG.warning("the %s folder has no readable file", delivery.feed.name)
    store = TableStore(spark, f"{job.load.target}/unreadable")
    for name, quarantined_df in quarantine_unreadable(
        store, national, municipal
    ).items():
        if count := quarantined_df.count():
            _LOG.warning(
                "%s: %d, kept in %s", name.replace("_", " "), count, store.root
            )
    return stage_deliveries(national, municipal, job.load)


def _combine_file_records(delivery: Delivery) -> DataFrame:
    """Return the records from all files, with a ``line_no`` that orders them across files."""
    records = delivery.records().withColumn(
        "line_no", F.struct(*delivery.origin, "line_no")
    )
    return records.drop(*delivery.origin)
