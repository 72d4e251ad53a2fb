"""Queries over ``municipality_records``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.register import identity, records
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources.tables import read_table, split_by_arrival


def check_municipality_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source records that violate a constraint of the municipality dimension."""
    return records.check_records(_read_records(spark, data_dir))


def upsert_municipalities(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the earlier and then the later records into the dimension table, and return it."""
    store = TableStore(spark, target or create_scratch_folder(spark))
    for batch in split_by_arrival(_read_records(spark, data_dir), "received_at"):
        records.upsert_records(batch, store)
    return store.read(records.CURRENT_MUNICIPALITIES).drop("received_at")


def municipality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's SCD Type 2 history, with a validity interval per version."""
    return records.build_scd2_history(_read_records(spark, data_dir))


def municipality_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate municipalities with different codes and equal or similar names."""
    return identity.find_name_variants(_read_records(spark, data_dir))


def municipality_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that belong to the same municipality across code and name changes."""
    return identity.resolve_identity_groups(_read_records(spark, data_dir))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipality_records")
