"""Validate register records and maintain the municipality dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.defaults import DEPARTMENT_CODES
from tallyhouse.functions.cells import is_valid_count
from tallyhouse.functions.conditions import any_of
from tallyhouse.functions.names import MAX_NAME_LENGTH, is_valid_name
from tallyhouse.operators.aggregates import keep_last
from tallyhouse.operators.columns import upper_case
from tallyhouse.operators.constraints import (
    check_domain,
    check_not_null,
    check_primary_key,
    build_key_set,
)
from tallyhouse.operators.joins import Measured, measure
from tallyhouse.operators.series import (
    lead,
    range_partition_and_sort,
    apply_range_partitioned_windows,
    place,
    lag,
)
from tallyhouse.scratch import stage
from tallyhouse.sinks.merge import MergedTable, merge_into
from tallyhouse.sinks.store import TableStore

CODE = "codigo_municipio"
RECORD_ORDER = ("received_at", "record_id")
_ATTRIBUTE_COLUMNS = ("nombre_municipio", "codigo_departamento", "poblacion")

CURRENT_MUNICIPALITIES = MergedTable(
    "municipalities",
    {
        CODE: "bigint",
        "nombre_municipio": "string",
        "codigo_departamento": "int",
        "poblacion": "int",
        "record_id": "bigint",
        "received_at": "timestamp_ntz",
    },
    keys=[CODE],
    order=RECORD_ORDER,
)


def filter_usable_records(records: DataFrame) -> DataFrame:
    """Keep records with a non-null code and a valid name, name length, department and population."""
    name_column = "nombre_municipio"
    return records.filter(
        F.col(CODE).isNotNull()
        & F.col("codigo_departamento").between(*DEPARTMENT_CODES)
        & is_valid_count(F.col("poblacion"))
        & (F.length(name_column) <= MAX_NAME_LENGTH)
        & is_valid_name(name_column)
    )


def get_registered_codes(records: DataFrame) -> Measured:
    """Return the codes that have at least one usable record."""
    return build_key_set(filter_usable_records(records), [CODE])


def get_current_departments(records: DataFrame) -> Measured:
    """Return each registered code with the department from its latest usable record."""
    latest_records = keep_last(filter_usable_records(records), [CODE], RECORD_ORDER)
    return measure(latest_records.select(CODE, "codigo_departamento"))


def check_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, count their ``copies`` and flag dimension constraint violations."""
    df = records.groupBy(*records.columns).agg(F.count("*").alias("copies"))
    df = check_not_null(df, [CODE, *_ATTRIBUTE_COLUMNS])
    df = check_domain(df, {"nombre_municipio": MAX_NAME_LENGTH}, [CODE, "poblacion"])
    df = check_primary_key(df, [CODE], RECORD_ORDER)
    is_orphan = any_of([~F.col("codigo_departamento").between(*DEPARTMENT_CODES)])
    return df.withColumn("no_parent", is_orphan).select(
        "record_id",
        "copies",
        "has_null",
        "too_long",
        "out_of_range",
        "no_parent",
        "repeated_key",
    )


def upsert_records(records: DataFrame, store: TableStore) -> None:
    """Upsert records into the dimension table. An older record never overwrites a newer one."""
    updates = upper_case(filter_usable_records(records), ["nombre_municipio"])
    with store.transaction():
        merge_into(store, CURRENT_MUNICIPALITIES, updates)


def build_scd2_history(records: DataFrame) -> DataFrame:
    """Build each municipality's SCD Type 2 history with ``[valid_from, valid_to)`` intervals.

    A record starts a new version if its attributes differ from the previous one, ignoring case.
    """
    deduplicated = upper_case(
        filter_usable_records(records).distinct(), ["nombre_municipio"]
    )
    partitioned = range_partition_and_sort(deduplicated, [CODE], RECORD_ORDER)
    attributes = F.struct(*_ATTRIBUTE_COLUMNS)
    with_previous = apply_range_partitioned_windows(
        partitioned, [CODE], before=lag(attributes)
    )
    changes = stage(
        with_previous.filter(~attributes.eqNullSafe(F.col("before"))).drop("before")
    )
    versions = apply_range_partitioned_windows(
        changes, [CODE], version_no=place(), valid_to=lead(F.col("received_at"))
    )
    return versions.withColumn("poblacion", F.col("poblacion").cast("int")).select(
        CODE,
        "version_no",
        *_ATTRIBUTE_COLUMNS,
        F.col("received_at").alias("valid_from"),
        "valid_to"
    )
