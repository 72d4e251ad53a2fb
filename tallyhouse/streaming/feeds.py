"""Streaming jobs that clean the national feed and the municipal sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.defaults import YEAR
from tallyhouse.plans.deliveries.merging import municipal_versions
from tallyhouse.plans.municipal.cleaning import DEATH_COLUMNS
from tallyhouse.plans.national.cleaning import COUNTRY_DATE_KEY, filter_valid_lines
from tallyhouse.sinks.merge import MergedTable, merge_into
from tallyhouse.sinks.store import TableStore, Table, partition_by_month
from tallyhouse.sources.deliveries import STATUS_OK, parse_csv_texts
from tallyhouse.sources.feeds import COUNT_COLUMNS, MUNICIPAL
from tallyhouse.streaming.sink import stream_to_store

FIRST_LINES = MergedTable(
    "national_first_lines",
    {
        "country_code": "string",
        "date_reported": "date",
        "line_no": "bigint",
        **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    },
    partition_by_month("date_reported"),
    keys=COUNTRY_DATE_KEY,
    order=["line_no"],
    last_wins=False,
)
SHEET_ROWS = Table("sheet_rows", {"file_id": "bigint", **DEATH_COLUMNS})
SHEET_FILES = Table(
    "sheet_files", {"file_id": "bigint", "file_name": "string", "status": "string"}
)


def stream_clean_national_lines(
    lines_df: DataFrame,
    store: TableStore,
    year: int = YEAR,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the lowest-numbered valid line per country and date, regardless of arrival order."""
    valid_df = filter_valid_lines(lines_df, year=year).select(*FIRST_LINES.columns)
    return stream_to_store(
        valid_df,
        store,
        lambda batch_df: merge_into(store, FIRST_LINES, batch_df),
        interval,
    )


def append_municipal_sheets(
    files_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append the cleaned rows of each delivered sheet, and record every file with its status."""

    def process_batch(batch_df: DataFrame) -> None:
        store.append(SHEET_ROWS, municipal_versions(batch_df))
        store.append(SHEET_FILES, parse_csv_texts(batch_df, MUNICIPAL).files)

    return stream_to_store(files_df, store, process_batch, interval)


def summarize_sheet_ingestion(store: TableStore) -> DataFrame:
    """Return each delivered sheet's acceptance status and summary statistics of its stored rows."""
    stats_df = (
        store.read(SHEET_ROWS)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("muertes").alias("muertes"),
            F.min("fecha").alias("first_date"),
            F.max("fecha").alias("last_date"),
        )
    )
    files_df = store.read(SHEET_FILES).select(
        "file_id", (F.col("status") == STATUS_OK).alias("accepted")
    )
    return files_df.join(stats_df, "file_id", "left").fillna(
        0, subset=["n_rows", "muertes"]
    )
