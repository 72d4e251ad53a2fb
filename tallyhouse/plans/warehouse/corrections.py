"""Upsert late-arriving death reports into the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.defaults import YEAR
from tallyhouse.functions.conditions import first_matching_condition
from tallyhouse.operators.filters import filter_year
from tallyhouse.operators.joins import measure
from tallyhouse.operators.ordering import ROW_NO, number_rows
from tallyhouse.operators.spreading import repartition_by_keys
from tallyhouse.plans.reports.counts import CODE_DATE_KEY, get_latest_counts
from tallyhouse.plans.warehouse.tables import DEATHS, MUNICIPALITIES, Warehouse
from tallyhouse.scratch import stage


def apply_corrections(
    warehouse: Warehouse, reports: DataFrame, year: int = YEAR
) -> DataFrame:
    """Upsert the latest reported count for each municipality and date in ``year``.

    Existing facts keep their ids. Reports for unknown municipalities are ignored. Only month
    partitions with a report are rewritten. Returns the ids that were ``updated`` or ``inserted``.
    """
    latest_counts = get_latest_counts(filter_year(reports, "fecha", year))
    valid_counts = latest_counts.join(
        warehouse.keys(MUNICIPALITIES).hinted(), MUNICIPALITIES.key, "left_semi"
    )
    corrections = measure(valid_counts)
    months = DEATHS.partitioning.values_in(corrections.df)

    max_rows = warehouse.rows_stored(DEATHS) + corrections.rows
    matched_df = _match_corrections(
        warehouse.read(DEATHS, months), corrections.df, max_rows
    )
    # Only the rewrite needs the unchanged facts. All other steps prune that partition.
    merged_df = stage(_with_corrected_counts(matched_df), divided_by="outcome")
    outcome = F.col("outcome")
    existing_df = merged_df.filter(outcome != "inserted")
    unmatched_df = merged_df.filter(outcome == "inserted")
    numbered_inserts = number_rows(
        unmatched_df, ["fecha", MUNICIPALITIES.key], corrections.rows
    )
    new_id = F.col(ROW_NO) + warehouse.rows_stored(DEATHS)
    inserts_df = numbered_inserts.rows().withColumn(DEATHS.key, new_id).drop(ROW_NO)

    upserted_df = existing_df.unionByName(inserts_df)
    with warehouse.transaction():
        warehouse.replace(DEATHS, upserted_df, months)
        warehouse.count_added_rows(DEATHS, numbered_inserts.count)
    return upserted_df.filter(outcome != "kept").select(DEATHS.key, "outcome")


def _match_corrections(
    facts: DataFrame, corrections: DataFrame, max_rows: int
) -> DataFrame:
    """Return each fact with its ``reported`` count, plus unmatched corrections with a null id.

    Unlike a join on code and date, this co-locates a municipality's daily rows so they compress
    well. The number of calendar days bounds the rows per municipality.
    """
    combined_df = facts.unionByName(corrections, allowMissingColumns=True)
    key_window = Window.partitionBy(*CODE_DATE_KEY)
    is_correction = F.isnull(DEATHS.key)
    annotated_df = repartition_by_keys(
        combined_df, [MUNICIPALITIES.key], max_rows
    ).withColumns(
        {
            "reported": F.max(F.when(is_correction, F.col("muertes"))).over(key_window),
            "_facts": F.count(DEATHS.key).over(key_window),
        }
    )
    return annotated_df.filter(~is_correction | (F.col("_facts") == 0)).drop("_facts")


def _with_corrected_counts(matched_df: DataFrame) -> DataFrame:
    """Apply the reported count where present and add each row's upsert ``outcome``."""
    outcome = first_matching_condition(
        inserted=F.isnull(DEATHS.key),
        updated=F.col("reported") != F.col("muertes"),
        kept=F.lit(True),
    )
    columns = {"muertes": F.coalesce("reported", "muertes"), "outcome": outcome}
    return matched_df.withColumns(columns).drop("reported")
