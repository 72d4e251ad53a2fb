"""Queries that build the warehouse from ``national_feed`` and ``municipal_feed``.

Load queries accept the fields of ``LoadSettings`` as keyword arguments and write to a scratch
folder unless given a ``target``.
"""

import logging
import uuid
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace
from functools import partial
from importlib import resources
from operator import call
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import BATCH_SIZE, COUNTRY, YEAR
from tallyhouse.operators.batches import build_load_report
from tallyhouse.operators.filters import split_by_predicate
from tallyhouse.operators.joins import flag_possible_matches, lookup, measure
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.municipal.cleaning import clean_lines, clean_municipal
from tallyhouse.plans.national.cleaning import clean_national
from tallyhouse.plans.warehouse import (
    analysis,
    comparison,
    corrections,
    dry_run,
    load,
    losses,
    star,
)
from tallyhouse.plans.warehouse.from_files import stage_deliveries
from tallyhouse.plans.warehouse.tables import (
    DEATHS,
    DEPARTMENTS,
    MUNICIPALITIES,
    SUMMARY,
    TableInputs,
)
from tallyhouse.rules import CleaningRules
from tallyhouse.scratch import checkpoint, create_scratch_folder
from tallyhouse.settings import LoadSettings, read_load_settings
from tallyhouse.sinks.store import TableStore, refresh_table
from tallyhouse.sinks.transactions import LiveDatabase, sqlite_database
from tallyhouse.sources.deliveries import parse_csv_texts
from tallyhouse.sources.feeds import MUNICIPAL, NATIONAL
from tallyhouse.sources.sheet import pack_day_columns
from tallyhouse.sources.tables import read_table

_LOG = logging.getLogger(__name__)


def dim_department(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Build the department dimension from the cleaned municipal feed, before key validation."""
    return star.build_dim_department(
        _read_clean_locations(spark, data_dir, CleaningRules(year=year))
    )


def dim_municipality(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Build the municipality dimension from the cleaned feed, before constraint validation."""
    return star.build_dim_municipality(
        _read_clean_locations(spark, data_dir, CleaningRules(year=year))
    )


def fact_municipal_deaths(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return the daily deaths per municipality used as input to the load."""
    return star.build_fact_municipal_deaths(
        clean_municipal(_read_municipal_feed(spark, data_dir), year)
    )


def daily_summary(
    spark: SparkSession, data_dir: str, country: str = COUNTRY, year: int = YEAR
) -> DataFrame:
    """Return daily national cases and deaths, with death counts for the capital and interior."""
    national_df = clean_national(_feed(spark, data_dir), country, year)
    return star.daily_summary(
        national_df, clean_municipal(_read_municipal_feed(spark, data_dir), year)
    )


def reconcile_national_municipal(
    spark: SparkSession, data_dir: str, country: str = COUNTRY, year: int = YEAR
) -> DataFrame:
    """Reconcile daily national and municipal death counts, including dates in only one feed."""
    national_df = clean_national(_feed(spark, data_dir), country, year)
    return star.reconcile_death_counts(
        national_df, clean_municipal(_read_municipal_feed(spark, data_dir), year)
    )


def load_warehouse(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Clean both feeds, load the four tables in batches and return the load report."""
    return _load(spark, data_dir, _build_load_settings(spark, **options)).report()


def load_batch_log(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Load the warehouse and return the batch log."""
    return _load(spark, data_dir, _build_load_settings(spark, **options)).batch_log()


def load_dimensions(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Load only the two dimensions and return the stored municipalities with their departments."""
    settings = _build_load_settings(spark, **options)

    def prepare_inputs() -> TableInputs:
        locations = checkpoint(_read_clean_locations(spark, data_dir, settings))
        return {
            DEPARTMENTS: star.build_dim_department(locations),
            MUNICIPALITIES: star.build_dim_municipality(locations),
        }

    warehouse = load.Load.start(spark, settings, prepare_inputs).finish().warehouse
    joined_df = lookup(
        warehouse.read(MUNICIPALITIES), warehouse.read(DEPARTMENTS), [DEPARTMENTS.key]
    )
    return joined_df.select(
        MUNICIPALITIES.key, "nombre_municipio", *DEPARTMENTS.columns, "poblacion"
    )


def load_municipal_deaths(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Load the dimensions and the municipal facts, and return the stored facts with their ids."""
    completed_load = load.load_warehouse(
        None,
        _read_municipal_feed(spark, data_dir),
        _build_load_settings(spark, **options),
    )
    return completed_load.warehouse.read(DEATHS)


def load_daily_summary(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Load only the daily summary and return the stored rows with their ids."""
    settings = _build_load_settings(spark, **options)

    def prepare_inputs() -> TableInputs:
        inputs = star.offers_from_feeds(
            _feed(spark, data_dir), _read_municipal_feed(spark, data_dir), settings
        )
        return {SUMMARY: inputs[SUMMARY]}

    return (
        load.Load.start(spark, settings, prepare_inputs)
        .finish()
        .warehouse.read(SUMMARY)
    )


def load_resume_after_stop(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Interrupt a load after its first fact commit, resume it, and aggregate the facts by date."""
    settings = _build_load_settings(
        spark, **{"load_id": uuid.uuid4().hex, "installments": 2, **options}
    )
    interrupted_load = load.start_from_feeds(
        _feed(spark, data_dir), _read_municipal_feed(spark, data_dir), settings
    )
    for table in interrupted_load.steps():
        if table is DEATHS:
            break
    facts = _load(spark, data_dir, settings).warehouse.read(DEATHS)
    return facts.groupBy("fecha").agg(
        F.count("*").alias("n_rows"),
        F.sum("muertes").alias("muertes"),
        F.min(DEATHS.key).alias("first_id"),
        F.max(DEATHS.key).alias("last_id"),
    )


def load_dry_run(
    spark: SparkSession,
    data_dir: str,
    batch_sizes: Sequence[int] = (1, 10, 50, 500),
    **rules: Any,
) -> DataFrame:
    """Report how many rows each batch size would reject, without accessing a warehouse."""
    inputs = star.offers_from_feeds(
        _feed(spark, data_dir),
        _read_municipal_feed(spark, data_dir),
        CleaningRules(**rules),
    )
    return dry_run.dry_run(spark, inputs, batch_sizes)


def apply_death_corrections(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Load the facts, upsert ``death_reports``, and return each fact with its ``outcome``."""
    settings = _build_load_settings(spark, **options)
    warehouse = load.load_warehouse(
        None, _read_municipal_feed(spark, data_dir), settings
    ).warehouse
    reports = read_table(spark, data_dir, "death_reports")
    changes = measure(corrections.apply_corrections(warehouse, reports, settings.year))
    flagged_df = flag_possible_matches(
        warehouse.read(DEATHS), changes, [DEATHS.key], "_may_differ"
    )
    candidates_df, unchanged_df = split_by_predicate(flagged_df, F.col("_may_differ"))
    joined_df = candidates_df.join(changes.hinted(), DEATHS.key, "left")
    facts = joined_df.unionByName(unchanged_df, allowMissingColumns=True).drop(
        "_may_differ"
    )
    return facts.fillna({"outcome": "kept"})


def load_with_local_rules(
    spark: SparkSession, data_dir: str, settings_file: str | None = None
) -> DataFrame:
    """Run a load from a settings file and return the summary with the stored fact count per date.

    The example file fills missing values, accepts department codes 1 to 99 and uses department 2
    as the capital.
    """
    with resources.as_file(
        resources.files(__package__) / "local_rules.json"
    ) as example_path:
        path = settings_file or str(example_path)
        settings = read_load_settings(spark, path, target=create_scratch_folder(spark))
    completed_load = _load(spark, data_dir, settings)
    for row in completed_load.report().collect():
        _LOG.info(
            "%s: %d rows offered, %d loaded; %d batches inserted, %d failed", *row
        )
    fact_counts = (
        completed_load.warehouse.read(DEATHS)
        .groupBy("fecha")
        .agg(F.count("*").alias("stored_facts"))
    )
    summary_df = completed_load.warehouse.read(SUMMARY).join(
        fact_counts, "fecha", "left"
    )
    return summary_df.fillna({"stored_facts": 0}).select(
        *SUMMARY.columns, "stored_facts"
    )


def publish_analysis_table(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Load the warehouse and write its four tables as one flat table partitioned by month."""
    settings = _build_load_settings(spark, **options)
    denormalised_df = analysis.denormalise_facts(
        _load(spark, data_dir, settings).warehouse, settings.capital_code
    )
    return refresh_table(denormalised_df, settings.target, analysis.ANALYSIS)


def trace_load_losses(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Load the warehouse and trace all rejections to their root-cause rows and source lines."""
    settings = _build_load_settings(spark, **options)
    municipal_df = _read_municipal_feed(spark, data_dir)
    lines, days = star.materialize_clean_sheet(municipal_df, settings)
    prepare_inputs = partial(
        star.offers_from_lines, _feed(spark, data_dir), lines, days, settings
    )
    return losses.trace_losses(
        load.Load.start(spark, settings, prepare_inputs).finish(), lines, days
    )


def warehouse_diff(
    spark: SparkSession, data_dir: str, target: str | None = None, **rules: Any
) -> DataFrame:
    """Diff a warehouse loaded from the two feeds against one loaded from the delivered files."""
    target = target or create_scratch_folder(spark)
    old_settings, new_settings = (
        LoadSettings(f"{target}/{name}", **rules) for name in ("old", "new")
    )

    def prepare_delivery_inputs() -> TableInputs:
        feeds = (NATIONAL, replace(MUNICIPAL, date_format=new_settings.date_format))
        deliveries = (
            parse_csv_texts(read_table(spark, data_dir, f"{feed.name}_files"), feed)
            for feed in feeds
        )
        return stage_deliveries(*deliveries, new_settings)

    load_tasks = [
        lambda: _load(spark, data_dir, old_settings).warehouse,
        lambda: load.Load.start(spark, new_settings, prepare_delivery_inputs)
        .finish()
        .warehouse,
    ]
    return comparison.compare_warehouses(
        *run_in_parallel(spark, call, load_tasks),
        TableStore(spark, f"{target}/changes"),
    )


def _build_load_settings(
    spark: SparkSession, target: str | None = None, **options: Any
) -> LoadSettings:
    return LoadSettings(target or create_scratch_folder(spark), **options)


def _load(spark: SparkSession, data_dir: str, settings: LoadSettings) -> load.Load:
    return load.load_warehouse(
        _feed(spark, data_dir), _read_municipal_feed(spark, data_dir), settings
    )


def _read_clean_locations(
    spark: SparkSession, data_dir: str, rules: CleaningRules
) -> DataFrame:
    lines = pack_day_columns(
        _read_municipal_feed(spark, data_dir), rules.year, rules.date_format
    )
    return clean_lines(lines, rules.department_codes).drop("cells")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "national_feed")


def _read_municipal_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipal_feed")
