"""Check that jobs partition their work and return the same rows with a low rows-per-task target."""

import json
import re
import shutil
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import keep_first
from tallyhouse.operators.constraints import check_foreign_key, find_orphans
from tallyhouse.operators.joins import flag_possible_matches, measure
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.spreading import ROWS_PER_TASK_KEY
from tallyhouse.plans.municipal.cleaning import clean_municipal
from tallyhouse.plans.municipal.mortality import compute_running_deaths
from tallyhouse.plans.municipal.quality import find_reporting_gaps
from tallyhouse.plans.national import replay
from tallyhouse.plans.national.quality import find_rejected_lines
from tallyhouse.plans.steps.queries import dedup_keep_first
from tallyhouse.plans.warehouse.analysis import denormalise_facts
from tallyhouse.plans.warehouse.comparison import find_changed_keys
from tallyhouse.plans.warehouse.corrections import apply_corrections
from tallyhouse.plans.warehouse.dry_run import dry_run
from tallyhouse.plans.warehouse.from_files import run_job
from tallyhouse.plans.warehouse.load import Load
from tallyhouse.plans.warehouse.tables import (
    DEATHS,
    DEPARTMENTS,
    MUNICIPALITIES,
    TABLES,
    Warehouse,
)
from tallyhouse.session import session_settings, small_scans
from tallyhouse.settings import LoadSettings, read_settings
from tallyhouse.sinks.store import TableStore, refresh_table
from tallyhouse.sources.feeds import NATIONAL
from tallyhouse.sources.tables import SCHEMAS
from tests.helpers import make_df, get_plan_operators, get_formatted_plan, rows_of
from tests.sample_feeds import (
    MUNICIPAL_CSV,
    NATIONAL_CSV,
    TABLE_ROWS,
    build_sheet_schema,
)

TASK_ROWS = 500
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
PLACES, DAYS = 200, 60
FACT_ROW_COUNT = PLACES * DAYS


@pytest.fixture(autouse=True)
def tiny_tasks(spark):
    with session_settings(spark, {ROWS_PER_TASK_KEY: str(TASK_ROWS)}):
        yield


@contextmanager
def stages_run(spark) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages += map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)


def count_shuffled_rows(stages) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def count_input_rows(stages) -> int:
    return sum(stage.inputRecords() for stage in stages)


def get_max_partition_size(df, partition_col) -> int:
    return max(size for _, size in df.groupBy(partition_col).count().collect())


def make_input_facts(spark):
    return spark.range(FACT_ROW_COUNT).selectExpr(
        f"id % {PLACES} codigo_municipio",
        f"date_add(DATE '2021-01-01', int(id div {PLACES})) fecha",
        "id % 7 muertes",
    )


def start_load(spark, target, facts_df, **settings) -> Load:
    municipalities_df = spark.range(PLACES).selectExpr(
        "id codigo_municipio",
        "'X' nombre_municipio",
        "1L codigo_departamento",
        "9L poblacion",
    )
    input_dfs = {
        DEPARTMENTS: spark.sql(
            "SELECT 1L codigo_departamento, 'UNO' nombre_departamento"
        ),
        MUNICIPALITIES: municipalities_df,
        DEATHS: facts_df,
    }
    return Load.start(spark, LoadSettings(str(target), **settings), lambda: input_dfs)


def load_facts(spark, target) -> Load:
    return start_load(spark, target, make_input_facts(spark)).finish()


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Load:
    with session_settings(
        spark, {ROWS_PER_TASK_KEY: str(TASK_ROWS), **NO_BROADCAST_CONF}
    ):
        return load_facts(spark, tmp_path_factory.mktemp("loaded"))


def test_sort_partition_count_scales_with_row_count(spark):
    numbered_df = number_rows(
        make_input_facts(spark), DEATHS.load_order, FACT_ROW_COUNT
    ).rows()
    assert get_max_partition_size(numbered_df, F.input_file_name()) <= 2 * TASK_ROWS
    expected = (F.dayofyear("fecha") - 1) * PLACES + F.col("codigo_municipio") + 1
    assert numbered_df.filter(F.col("row_no") == expected).count() == FACT_ROW_COUNT


def test_dry_run_does_not_shuffle_a_row_per_valid_batch(spark):
    nullable_deaths = F.when(F.col("codigo_municipio") > 1, F.col("muertes"))
    with stages_run(spark) as stages:
        facts_df = make_input_facts(spark).withColumn("muertes", nullable_deaths)
        report = rows_of(dry_run(spark, {DEATHS: facts_df}, [1, 50]).drop("table_name"))
    assert report == [
        (1, FACT_ROW_COUNT, 11880, 11880, 120),
        (50, FACT_ROW_COUNT, 9000, 180, 60),
    ]
    assert count_shuffled_rows(stages) < 1.2 * FACT_ROW_COUNT


def test_load_sorts_facts_in_bounded_partitions_and_assigns_global_ids(loaded):
    assert (
        get_max_partition_size(loaded.offered(DEATHS), F.input_file_name())
        <= 2 * TASK_ROWS
    )
    expected = (F.dayofyear("fecha") - 1) * PLACES + F.col("codigo_municipio") + 1
    assert (
        loaded.warehouse.read(DEATHS).filter(F.col(DEATHS.key) == expected).count()
        == FACT_ROW_COUNT
    )


@pytest.mark.parametrize(
    "limit", ["1k", "200"], ids=["orphans broadcast", "orphans shuffled"]
)
def test_large_parent_table_adds_no_scan_or_shuffle_of_valid_facts(
    spark, tmp_path, limit
):
    orphans_df = spark.range(PLACES, PLACES + 10).selectExpr(
        "id", "DATE '2021-12-31'", "0L"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        load = start_load(spark, tmp_path, make_input_facts(spark).union(orphans_df))
        with stages_run(spark) as stages:
            load.finish()
    assert rows_of(load.rejected(DEATHS), "reason") == [("no_parent",)] * 10
    assert load.warehouse.read(DEATHS).count() == FACT_ROW_COUNT
    assert count_input_rows(stages) < 4.5 * FACT_ROW_COUNT
    assert count_shuffled_rows(stages) < 0.3 * FACT_ROW_COUNT


@pytest.mark.parametrize(
    ("limit", "resumed"), [("1k", False), ("-1", False), ("1k", True)]
)
def test_rejection_reasons_are_preserved_with_large_parent_table(
    spark, tmp_path, limit, resumed
):
    cases = [
        (-1, 0, "no_parent"),
        (0, 0, "batch_mate"),
        (1, 5, None),
        (1, 5, None),
        (2, 2**31, "out_of_range"),
        (2, None, "null_value"),
        (PLACES, 1, "no_parent"),
        (PLACES, 1, "no_parent"),
        (2**31, 1, "out_of_range"),
        (None, 1, "null_value"),
    ]
    rows = [(code, date(2021, 1, 1), deaths) for code, deaths, _ in cases]
    facts_df = make_df(
        spark, "codigo_municipio bigint, fecha date, muertes bigint", rows
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        started_load = start_load(
            spark, tmp_path, facts_df, batch_size=2, installments=2
        )
        load = (Load(started_load.warehouse) if resumed else started_load).finish()
    expected_rejects = [(n, *row) for n, row in enumerate(cases, 1) if row[-1]]
    assert (
        rows_of(
            load.rejected(DEATHS), "row_no", "codigo_municipio", "muertes", "reason"
        )
        == expected_rejects
    )
    assert rows_of(load.warehouse.read(DEATHS)) == [
        (n, 1, date(2021, 1, 1), 5) for n in (1, 2)
    ]


def test_hot_orphan_key_is_distributed_across_bounded_partitions(
    spark, as_on_a_cluster
):
    df = spark.range(FACT_ROW_COUNT).selectExpr(
        "id", f"if(id % 5 = 0, -1, id % {PLACES}) key"
    )
    parent_keys = measure(spark.range(PLACES).toDF("key"))
    checked_df = check_foreign_key(df, parent_keys, find_orphans(df, parent_keys))
    actual = rows_of(
        checked_df.withColumn("task", F.spark_partition_id()), "id", "no_parent", "task"
    )
    assert [row[:2] for row in actual] == [
        (n, n % 5 == 0) for n in range(FACT_ROW_COUNT)
    ]
    assert max(Counter(task for *_, task in actual).values()) < 4 * TASK_ROWS


def test_partitioned_table_write_uses_small_input_splits(spark, tmp_path):
    single_day_df = (
        make_input_facts(spark)
        .filter("fecha = '2021-01-01'")
        .withColumn(DEATHS.key, F.lit(1))
    )
    single_day_df.repartition(6).write.parquet(source := str(tmp_path / "source"))
    high_open_cost_conf = {
        "spark.sql.files.openCostInBytes": "16m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(spark, high_open_cost_conf):
        stored_df = refresh_table(
            spark.read.parquet(source), str(tmp_path / "target"), DEATHS
        )
    assert len(stored_df.inputFiles()) == 6


def test_split_size_is_restored_after_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    first = ExitStack()
    second = ExitStack()
    original_value = spark.conf.get(conf_key)
    first.enter_context(small_scans(spark))
    second.enter_context(small_scans(spark))
    first.close()
    value_after_first_exit = spark.conf.get(conf_key)
    second.close()
    assert (value_after_first_exit, spark.conf.get(conf_key)) == (
        str(2**24),
        original_value,
    )


def make_sheet_of_ones(spark, places: int, days: int):
    date_cols = [f"{date(2021, 1, 1) + timedelta(n):%m/%d/%Y}" for n in range(days)]
    rows = [(n, "Uno", "1", "X", str(n), "9", *["1"] * days) for n in range(places)]
    return make_df(spark, build_sheet_schema(*date_cols), rows)


def test_running_totals_partition_count_scales_with_municipality_days(spark):
    totals_df = compute_running_deaths(
        clean_municipal(make_sheet_of_ones(spark, places=30, days=3))
    )
    assert totals_df.rdd.getNumPartitions() >= 30 * 365 / TASK_ROWS
    expected = [(code, total) for code in range(30) for total in (1, 2, 3)]
    assert rows_of(totals_df, "codigo_municipio", "deaths_to_date") == expected


def test_hot_keys_of_wide_rows_are_preaggregated_before_shuffle(spark):
    df = spark.range(4000).selectExpr(
        "id", "if(id < 100, id, nullif(id % 2, 1)) key", "'x' text"
    )
    with stages_run(spark) as stages:
        actual = rows_of(keep_first(df, ["key"], ["id"], weight=2))
    assert actual == [*((n, n, "x") for n in range(100)), (101, None, "x")]
    assert count_shuffled_rows(stages) < 1000


def make_single_day_feed(spark, num_countries: int, *extra_keys: tuple[str, str]):
    keys = [*(("1/1/2021", f"C{n}") for n in range(num_countries)), *extra_keys]
    rows = [
        (n, day, code, "", "", "1", "2", "3", "4") for n, (day, code) in enumerate(keys)
    ]
    return make_df(spark, SCHEMAS["national_feed"], rows)


def test_all_matches_are_flagged_with_few_false_positives_across_key_types(
    spark, as_on_a_cluster
):
    df = spark.range(10_000).selectExpr("int(nullif(id, 1)) key")
    lookup_table = measure(
        spark.range(0, 10_001, 10).selectExpr("if(id = 10000, id * id * id, id) key")
    )
    flagged_df = flag_possible_matches(df, lookup_table, ["key"], "flag").filter("flag")
    flagged_keys = {key for (key,) in rows_of(flagged_df, "key")}
    assert flagged_keys >= set(range(0, 10_000, 10))
    assert len(flagged_keys) < 1300


def test_only_keys_are_shuffled_for_valid_unique_lines(spark, as_on_a_cluster):
    feed_df = make_single_day_feed(spark, 3000, ("01/01/2021", "C7"), ("soon", "C8"))
    with stages_run(spark) as stages:
        rejected = rows_of(
            find_rejected_lines(feed_df), "line_no", "reason", "kept_line_no"
        )
    assert rejected == [(3000, "repeated_date", 7), (3001, "bad_date", None)]
    assert count_shuffled_rows(stages) < 1.2 * 3000


def test_facts_join_dimensions_in_bounded_partitions(spark, loaded):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = denormalise_facts(loaded.warehouse).withColumn(
            "task", F.spark_partition_id()
        )
        rows = rows_of(joined_df, DEATHS.key, "nombre_departamento", "task")
    assert [row[:2] for row in rows] == [(n + 1, "UNO") for n in range(FACT_ROW_COUNT)]
    assert max(Counter(task for *_, task in rows).values()) < 3 * TASK_ROWS


def test_comparison_keeps_each_municipality_in_one_bounded_partition(
    spark, loaded, tmp_path
):
    diff_df = find_changed_keys(
        DEATHS, loaded.warehouse, Warehouse(spark, str(tmp_path))
    )
    rows = diff_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter((len(row.old), len(row.new)) for row in rows) == {
        (1, 0): FACT_ROW_COUNT
    }
    assert len({(row.codigo_municipio, row.task) for row in rows}) == PLACES
    assert max(Counter(row.task for row in rows).values()) < 3 * TASK_ROWS
    assert find_changed_keys(DEATHS, loaded.warehouse, loaded.warehouse).count() == 0


def test_gap_detection_partition_count_scales_with_municipality_days(spark):
    gaps_df = find_reporting_gaps(
        clean_municipal(make_sheet_of_ones(spark, places=30, days=3))
    )
    assert gaps_df.rdd.getNumPartitions() >= 30 * 365 / TASK_ROWS
    assert rows_of(gaps_df) == [
        (1, n, date(2021, 1, 4), date(2021, 12, 31), 362) for n in range(30)
    ]


def test_gap_detection_does_not_sort_or_shuffle_daily_rows(spark):
    deaths_df = (
        make_input_facts(spark).withColumn("codigo_departamento", F.lit(1)).coalesce(2)
    )
    gaps_df = find_reporting_gaps(deaths_df)
    assert "Sort" not in get_plan_operators(get_formatted_plan(gaps_df))
    with stages_run(spark) as stages:
        actual = rows_of(gaps_df)
    assert actual == [
        (1, n, date(2021, 3, 2), date(2021, 12, 31), 305) for n in range(PLACES)
    ]
    assert count_shuffled_rows(stages) <= 2 * PLACES


@pytest.mark.parametrize(("year", "length"), [(2020, 366), (2021, 365)])
def test_gaps_may_start_and_end_on_any_day_of_the_year(spark, year, length):
    days = [date(year, 1, 1) + timedelta(n) for n in range(length)]
    gaps_by_municipality = [
        [],
        [days[1:]],
        [days[:-1]],
        [[day] for day in days[::2]],
        [[day] for day in days[1::2]],
        [days[:64], days[65:128], days[129:300]],
    ]
    reported, expected = [], []
    for code, gaps in enumerate(gaps_by_municipality):
        reported += [(1, code, day) for day in set(days).difference(*gaps)]
        expected += [(1, code, gap[0], gap[-1], len(gap)) for gap in gaps]
    schema = "codigo_departamento bigint, codigo_municipio bigint, fecha date"
    assert (
        rows_of(find_reporting_gaps(make_df(spark, schema, reported * 2), year))
        == expected
    )


def test_corrections_shuffle_stored_facts_once(spark, loaded, tmp_path):
    warehouse = Warehouse(
        spark, str(shutil.copytree(loaded.warehouse.root, tmp_path / "copy"))
    )
    days = [date(2021, 1, 1), date(2021, 2, 1), date(2021, 3, 2)]
    reports = [(n, datetime(2021, 4, 1), 0, day, 9) for n, day in enumerate(days)]
    with session_settings(spark, NO_BROADCAST_CONF), stages_run(spark) as stages:
        changes_df = apply_corrections(
            warehouse, make_df(spark, SCHEMAS["death_reports"], reports)
        )
    ids = [1, 31 * PLACES + 1, FACT_ROW_COUNT + 1]
    assert rows_of(changes_df) == list(
        zip(ids, ["updated", "updated", "inserted"], strict=True)
    )
    facts_df = warehouse.read(DEATHS)
    assert rows_of(facts_df.filter("muertes = 9"), DEATHS.key) == [(n,) for n in ids]
    assert facts_df.count() == FACT_ROW_COUNT + 1
    assert count_shuffled_rows(stages) < 1.2 * FACT_ROW_COUNT


def test_corrections_scan_unchanged_facts_only_for_join_and_rewrite(
    spark, loaded, tmp_path
):
    warehouse = Warehouse(
        spark, str(shutil.copytree(loaded.warehouse.root, tmp_path / "copy"))
    )
    first_day = date(2021, 1, 1)
    update_day = date(2021, 2, 1)
    insert_day = date(2021, 3, 2)
    valid = [
        (0, first_day, 0),
        *((code, day, 9) for day in (update_day, insert_day) for code in range(PLACES)),
    ]
    invalid = [
        (None, first_day, 9),
        (0, None, 9),
        (0, update_day, None),
        (1, first_day, -1),
        (PLACES, insert_day, 9),
    ]
    rows = [
        (n, datetime(2021, 4, 1), *report) for n, report in enumerate(valid + invalid)
    ]
    reports_df = make_df(spark, SCHEMAS["death_reports"], rows * 2)
    with stages_run(spark) as stages:
        changes = rows_of(apply_corrections(warehouse, reports_df))
    assert changes[:PLACES] == [(31 * PLACES + n + 1, "updated") for n in range(PLACES)]
    assert changes[PLACES:] == [
        (FACT_ROW_COUNT + n + 1, "inserted") for n in range(PLACES)
    ]
    assert rows_of(apply_corrections(warehouse, reports_df.limit(0))) == []
    assert warehouse.read(DEATHS).count() == FACT_ROW_COUNT + PLACES
    assert count_input_rows(stages) < 2.2 * FACT_ROW_COUNT


def test_load_from_files_joins_national_feed_to_headers_once(spark, tmp_path):
    # The short, blank, duplicate and malformed lines are synthetic test data.
    malformed = ['1/1/2021,MX,"Mexico,,1,1,1,1', "1/1/2021,MX,,,1,1,1,1,1"]
    edge_cases = ["1/1/2021", "", "1/1/2021,,,,1,1,1,1", *["1/1/2021,GT,,,9,9,9,9"] * 2]
    other_country_lines = [f"1/1/2021,C{n},GT,,1,1,1,1" for n in range(6000)]
    file_contents = {
        "national/1.csv": NATIONAL_CSV.replace(",GT,", ',"GT",'),
        "national/2.csv": "\n".join(
            [",".join(NATIONAL.columns), *malformed, *edge_cases, *other_country_lines]
        ),
        "national/3.csv": "",
        "municipal/1.csv": MUNICIPAL_CSV,
    }
    folders = {
        f"{feed}_folder": str(tmp_path / feed) for feed in ("national", "municipal")
    }
    target = str(tmp_path / "warehouse")
    file_contents["settings.json"] = json.dumps(
        {**folders, "target": target, "batch_size": 2}
    )
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())

    with session_settings(spark, NO_BROADCAST_CONF), stages_run(spark) as stages:
        run_job(spark, read_settings(spark, str(tmp_path / "settings.json")))
    assert [
        rows_of(Warehouse(spark, target).read(table)) for table in TABLES
    ] == TABLE_ROWS
    quarantine_store = TableStore(spark, f"{target}/unreadable")
    malformed_df = quarantine_store.read(
        quarantine_store.tables()["malformed_national_lines"]
    )
    assert rows_of(malformed_df) == [
        ("2.csv", n, line) for n, line in enumerate(malformed, 2)
    ]
    assert count_input_rows(stages) < 3.5 * len(other_country_lines)
    assert count_shuffled_rows(stages) < 1.5 * len(other_country_lines)


def test_replay_avoids_full_shuffle_of_stored_series(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    feed_df = make_single_day_feed(
        spark, 3000, ("2021-01-01", "C7"), ("2021-01-02", "C7")
    )
    replay.store_with_quarantine(feed_df, store)
    with session_settings(spark, NO_BROADCAST_CONF), stages_run(spark) as stages:
        outcomes_df = replay.with_stored_counts(
            replay.replay_bad_dates(store, "yyyy-MM-dd"), store
        )
        actual = rows_of(outcomes_df, "line_no", "outcome", "new_deaths")
    assert actual == [(3000, "repeated_date", None), (3001, "recovered", 3)]
    assert count_shuffled_rows(stages) < 300


def test_deduplication_sorts_raw_lines_only_after_shuffle(spark, tmp_path):
    feed_df = make_single_day_feed(
        spark, 3000, ("1/1/2021", "C7"), (None, None), (None, None)
    )
    feed_df.write.parquet(str(tmp_path / "national_feed.parquet"))
    deduplicated_df = dedup_keep_first(spark, str(tmp_path))
    operators = get_plan_operators(get_formatted_plan(deduplicated_df))
    assert operators.count("Exchange") == 1
    assert operators.index("Exchange") < operators.index("Sort")
    assert rows_of(deduplicated_df, "line_no") == [(n,) for n in [*range(3000), 3001]]


def test_blanks_and_commas_do_not_shift_cells_to_other_dates(spark):
    # The dirty cells are synthetic test data.
    cells = [None, "1,5", "7", "", ",", " +3 ", "2,", "4.0", None]
    date_cols = [f"01/{day:02}/2021" for day in range(1, len(cells) + 1)]
    sheet_df = make_df(
        spark, build_sheet_schema(*date_cols), [(1, "Uno", "1", "X", "5", "9", *cells)]
    )
    deaths_df = clean_municipal(sheet_df)
    assert rows_of(deaths_df, "fecha", "muertes") == [
        (date(2021, 1, day), count) for day, count in [(3, 7), (6, 3), (8, 4)]
    ]


def test_sheet_shuffle_uses_few_bytes_per_cell(spark):
    deaths_df = clean_municipal(make_sheet_of_ones(spark, places=30, days=365))
    assert len(deaths_df.collect()) == 30 * 365
    size_match = re.search(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) KiB", get_formatted_plan(deaths_df)
    )
    assert float(size_match[1]) * 1024 < 3 * 30 * 365


def test_multi_year_sheet_uses_more_partitions(spark):
    deaths_df = clean_municipal(
        make_sheet_of_ones(spark, places=12, days=750), year=None
    )
    assert deaths_df.rdd.getNumPartitions() >= 12 * 750 / TASK_ROWS
    assert deaths_df.count() == 12 * 750
