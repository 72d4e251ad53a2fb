"""Incremental upserts from overlapping files, keeping the latest file's valid values.

Within a file the first line takes precedence, as in the feeds. Across files an invalid value never
overwrites a valid one, and a file that omits a day does not delete it.
"""

from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.defaults import COUNTRY, YEAR
from tallyhouse.operators.aggregates import keep_first
from tallyhouse.operators.filters import filter_year
from tallyhouse.operators.joins import lookup, measure
from tallyhouse.operators.series import (
    range_partition_and_sort,
    apply_range_partitioned_windows,
    lag,
)
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.municipal.cleaning import (
    PLACE_KEY,
    clean_lines_per_file,
    daily_deaths,
)
from tallyhouse.plans.national.cleaning import (
    COUNTRY_DATE_KEY,
    SERIES_COLUMNS,
    filter_valid_lines,
)
from tallyhouse.plans.warehouse.star import daily_summary
from tallyhouse.plans.warehouse.tables import SUMMARY
from tallyhouse.scratch import checkpoint
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sinks.merge import MergedTable, merge_into
from tallyhouse.sinks.store import TableStore, Table, partition_by_month
from tallyhouse.sources.deliveries import FILE_ORDER, parse_csv_texts
from tallyhouse.sources.feeds import COUNT_COLUMNS, MUNICIPAL, NATIONAL, FeedSchema

_LINEAGE_COLUMNS = {"file_id": "bigint", "fetched_at": "timestamp_ntz"}

NATIONAL_COUNTS = MergedTable(
    "national_counts",
    {**SERIES_COLUMNS, **_LINEAGE_COLUMNS},
    partition_by_month("date_reported"),
    keys=COUNTRY_DATE_KEY,
    order=FILE_ORDER,
)
MUNICIPAL_COUNTS = MergedTable(
    "municipal_counts",
    {
        **dict.fromkeys(PLACE_KEY, "bigint"),
        "fecha": "date",
        "muertes": "bigint",
        **_LINEAGE_COLUMNS,
    },
    partition_by_month("fecha"),
    keys=(*PLACE_KEY, "fecha"),
    order=FILE_ORDER,
)
DAILY_SUMMARY = Table("daily_summary", SUMMARY.offered_columns)


def national_versions(
    files: DataFrame, country: str | None = None, year: int | None = None
) -> DataFrame:
    """Return the first valid line per file, country and date."""
    lines = filter_valid_lines(
        parse_csv_texts(_repartition_by_file(files), NATIONAL).records(), country, year
    )
    deduplicated = keep_first(lines, [*FILE_ORDER, *COUNTRY_DATE_KEY], ["line_no"])
    return deduplicated.select(*NATIONAL_COUNTS.columns)


def municipal_versions(files: DataFrame) -> DataFrame:
    """Return deaths per file, place and date, cleaning each file independently."""
    lines = parse_csv_texts(_repartition_by_file(files), MUNICIPAL).records()
    return daily_deaths(clean_lines_per_file(lines, FILE_ORDER), F.col("days"))


def national_revisions(files: DataFrame) -> DataFrame:
    """Return every value that differs from the most recent earlier file that reported it."""
    versions = range_partition_and_sort(
        national_versions(files), COUNTRY_DATE_KEY, FILE_ORDER
    )
    with_previous = apply_range_partitioned_windows(
        versions, COUNTRY_DATE_KEY, before=lag(F.struct("file_id", *COUNT_COLUMNS))
    )
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col("before.file_id").alias("previous_file_id"),
            F.col("before")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in COUNT_COLUMNS
    ]
    unpivoted = with_previous.select(
        *COUNTRY_DATE_KEY, "file_id", F.inline(F.array(*measure_structs))
    )
    return unpivoted.filter(F.col("old_value") != F.col("new_value"))


def merge_national(files: DataFrame, store: TableStore) -> None:
    """Upsert unprocessed files into the national counts table."""
    with store.transaction():
        merge_into(
            store,
            NATIONAL_COUNTS,
            national_versions(_register_new_files(files, NATIONAL, store)),
        )


def merge_municipal(files: DataFrame, store: TableStore) -> None:
    """Upsert unprocessed files into the municipal counts table."""
    with store.transaction():
        merge_into(
            store,
            MUNICIPAL_COUNTS,
            municipal_versions(_register_new_files(files, MUNICIPAL, store)),
        )


def update_summary(
    national_files: DataFrame,
    municipal_files: DataFrame,
    store: TableStore,
    country: str = COUNTRY,
    year: int = YEAR,
) -> None:
    """Ingest unprocessed files from both feeds and recompute the summary for the affected dates.

    The store holds the counts for one country and year, so it cannot be reused for another summary.
    """

    def ingest_national() -> DataFrame:
        new_files = _register_new_files(national_files, NATIONAL, store)
        versions = checkpoint(national_versions(new_files, country, year))
        merge_into(store, NATIONAL_COUNTS, versions)
        return versions.select("date_reported")

    def ingest_municipal() -> DataFrame:
        new_files = _register_new_files(municipal_files, MUNICIPAL, store)
        versions = filter_year(municipal_versions(new_files), "fecha", year)
        versions = checkpoint(MUNICIPAL_COUNTS.conform(versions))
        merge_into(store, MUNICIPAL_COUNTS, versions)
        return versions.select("fecha")

    with store.transaction():
        if store.notes.setdefault("summary_of", [country, year]) != [country, year]:
            raise ValueError(
                f"{store.root} holds the summary of {store.notes['summary_of']}"
            )
        affected_dates = run_in_parallel(
            store.spark, call, [ingest_municipal, ingest_national]
        )
        _recompute_days(DataFrame.union(*affected_dates), store)


def find_unmerged_files(
    files: DataFrame, feed: FeedSchema, store: TableStore
) -> DataFrame:
    """Return the files that are not yet recorded in the store's ledger.

    New files are identified from metadata alone. Their ID and fetch time ranges are then pushed
    down to the scan of the file contents, which skips files from earlier runs.
    """
    if not store.paths(_ledger_table(feed)):
        return files
    new_files = measure(
        files.select(*FILE_ORDER).join(
            store.read(_ledger_table(feed)), "file_id", "left_anti"
        )
    )
    ranges = new_files.df.agg(
        *(F.array(F.min(name), F.max(name)) for name in FILE_ORDER)
    ).first()
    for name, (low, high) in zip(FILE_ORDER, ranges, strict=True):
        # Pass timestamps as strings to avoid session time zone conversion.
        bounds = (
            F.lit(str(bound)).try_cast(_LINEAGE_COLUMNS[name]) for bound in (low, high)
        )
        files = files.filter(F.col(name).between(*bounds))
    return files.join(new_files.hinted().select("file_id"), "file_id", "left_semi")


def _repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition the raw files to avoid shuffling their much larger parsed lines later."""
    return files.repartition(get_shuffle_partitions(files.sparkSession), "file_id")


def _recompute_days(affected_dates: DataFrame, store: TableStore) -> None:
    dates = measure(affected_dates.distinct())
    months = MUNICIPAL_COUNTS.partitioning.values_in(dates.df)
    national = store.read(NATIONAL_COUNTS, months)
    municipal = store.read(MUNICIPAL_COUNTS, months)
    recomputed = daily_summary(
        lookup(
            national, dates.renamed("date_reported"), ["date_reported"], "left_semi"
        ),
        lookup(municipal, dates, ["fecha"], "left_semi"),
    )
    unchanged = lookup(store.read(DAILY_SUMMARY), dates, ["fecha"], "left_anti")
    store.replace(DAILY_SUMMARY, unchanged.unionByName(recomputed))


def _register_new_files(
    files: DataFrame, feed: FeedSchema, store: TableStore
) -> DataFrame:
    """Append unmerged files to the ledger within the caller's transaction, and return them."""
    new_files = find_unmerged_files(files, feed, store)
    store.append(_ledger_table(feed), new_files)
    return new_files


def _ledger_table(feed: FeedSchema) -> Table:
    return Table(f"merged_{feed.name}_files", {"file_id": "bigint"})
