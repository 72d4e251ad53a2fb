"""Table definition and CSV export for the cleaned series of all countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_date
from tallyhouse.operators.ordering import sort_rows
from tallyhouse.plans.national.cleaning import COUNTRY_DATE_KEY, SERIES_COLUMNS
from tallyhouse.sinks.csv_export import CsvExport
from tallyhouse.sinks.store import Table, partition_by_year
from tallyhouse.sources.csv_files import number_in_file_order
from tallyhouse.sources.feeds import COUNT_COLUMNS

NATIONAL_SERIES = Table(
    "national_series",
    {
        "country_code": "string",
        "date_reported": "date",
        "who_region": "string",
        **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    },
    partition_by_year("date_reported"),
)

NATIONAL_CSV = CsvExport(
    "national_csv",
    {"report_year": "int", **SERIES_COLUMNS, "date_reported": "string"},
    folder_by="report_year",
)


def export_series(series_df: DataFrame, target: str) -> str:
    """Write CSVs partitioned by year, sorted by country and ISO date across files in name order."""
    report_date = F.col("date_reported")
    export_df = series_df.withColumns(
        {"report_year": F.year(report_date), "date_reported": format_date(report_date)}
    )
    return NATIONAL_CSV.publish(
        sort_rows(export_df, ["report_year", *COUNTRY_DATE_KEY]), target
    )


def read_exported_series(spark: SparkSession, target: str) -> DataFrame:
    """Read the current export, adding each row's position in its year partition as ``row_no``."""
    numbered_df = number_in_file_order(
        NATIONAL_CSV.read(spark, target), "row_no", per_folder=True
    )
    return numbered_df.select("report_year", "row_no", *SERIES_COLUMNS)
