"""Queries over ``municipal_feed``. Writes go to a scratch folder unless a target is given."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import DEPARTMENT_CODES, YEAR
from tallyhouse.plans.municipal import cleaning, mortality, publishing, quality
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sinks.store import TableStore, quarantine
from tallyhouse.sources.tables import read_table


def clean_municipal(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    code_range: Sequence[int] = DEPARTMENT_CODES,
) -> DataFrame:
    """Validate and unpivot the wide sheet into deaths per department, municipality and day."""
    return cleaning.clean_municipal(
        _read_municipal_feed(spark, data_dir), year, code_range
    )


def municipal_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the lines that fail label validation and list them with the reason."""
    rejected = quality.find_rejected_lines(_read_municipal_feed(spark, data_dir))
    quarantined = quarantine(
        rejected, target or create_scratch_folder(spark), "municipal_rejects"
    )
    return quarantined.select("line_no", "reason", "expected_code")


def department_code_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the codes used for each department name, flagging the modal code and ties for it."""
    return quality.count_department_code_votes(_read_municipal_feed(spark, data_dir))


def municipal_cell_outcomes(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Count kept cells and dropped cells by reason, per department and day."""
    return quality.count_cell_outcomes(_read_municipal_feed(spark, data_dir), year)


def dimension_conflicts(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Find codes with conflicting attributes and flag those that would violate a primary key."""
    return quality.dimension_conflicts(_read_municipal_feed(spark, data_dir), year)


def municipal_reporting_gaps(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Find each municipality's runs of consecutive days without a valid count."""
    return quality.find_reporting_gaps(clean_municipal(spark, data_dir, year), year)


def deaths_rollup(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Roll up monthly and yearly deaths and rates per 100,000 by municipality, department and country."""
    return mortality.deaths_rollup(clean_municipal(spark, data_dir, year))


def mortality_ranking(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return each department's top ten municipalities by deaths per capita."""
    return mortality.mortality_ranking(clean_municipal(spark, data_dir, year))


def municipal_running_deaths(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Compute cumulative and rolling seven-day death totals, which the sheet does not provide."""
    return mortality.compute_running_deaths(clean_municipal(spark, data_dir, year))


def capital_interior_rates(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Compute weekly capital and interior death rates, adjusted for population and unreported days."""
    return mortality.compute_capital_interior_rates(
        clean_municipal(spark, data_dir, year)
    )


def backfill_all_years(
    spark: SparkSession, data_dir: str, target: str | None = None, year: int = YEAR
) -> DataFrame:
    """Backfill all years, rebuild the partition for ``year``, and return the yearly coverage."""
    sheet = _read_municipal_feed(spark, data_dir)
    store = TableStore(spark, target or create_scratch_folder(spark))
    publishing.backfill(sheet, store)
    publishing.backfill(sheet, store, year)
    return publishing.compute_yearly_coverage(store.read(publishing.MUNICIPAL_DEATHS))


def export_monthly_sheet(
    spark: SparkSession, data_dir: str, target: str | None = None, year: int = YEAR
) -> DataFrame:
    """Publish monthly deaths as CSV sheets partitioned by department and read them back."""
    target = target or create_scratch_folder(spark)
    sheet = publishing.monthly_sheet(clean_municipal(spark, data_dir, year))
    publishing.MONTHLY_SHEET.publish(sheet, target)
    return publishing.MONTHLY_SHEET.read(spark, target)


def _read_municipal_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipal_feed")
