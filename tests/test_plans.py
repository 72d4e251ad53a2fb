"""Test the physical plan properties that the jobs depend on at scale."""

import re

import pytest

from tallyhouse import catalog
from tallyhouse.plans.deliveries.audit import compute_file_stats
from tallyhouse.plans.deliveries.merging import municipal_versions, national_versions
from tallyhouse.plans.municipal.cleaning import clean_overlapping_lines
from tallyhouse.scratch import stage
from tallyhouse.session import session_settings
from tallyhouse.sources.deliveries import parse_csv_texts
from tallyhouse.sources.feeds import MUNICIPAL
from tallyhouse.sources.tables import read_table
from tests.helpers import get_plan_operators, get_formatted_plan

QUERIES = catalog.queries()


@pytest.fixture
def plan_of(spark, given_dir):
    def explain(name: str) -> str:
        with session_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
            return get_formatted_plan(QUERIES[name](spark, str(given_dir)))

    return explain


def test_country_and_year_filters_are_pushed_down_to_national_feed_scan(plan_of):
    plan = plan_of("clean_national")
    assert "EqualTo(country_code,GT)" in plan
    assert "StringEndsWith(date_reported,/2021)" in plan
    assert "who_region" not in plan


def test_year_filter_is_pushed_down_as_date_range(plan_of):
    assert "GreaterThanOrEqual(fecha,2021-01-01)" in plan_of("filter_year")


def test_sheet_scan_prunes_columns_of_other_years(plan_of):
    plan = plan_of("clean_municipal")
    assert "d_12_31_2021" in plan
    assert not re.search(r"d_\d+_\d+_202[02]", plan)


@pytest.mark.parametrize(
    "name", ["clean_municipal", "municipal_running_deaths", "municipal_reporting_gaps"]
)
def test_sheet_is_shuffled_once_before_unpivot(plan_of, name):
    operators = get_plan_operators(plan_of(name))
    assert operators.count("Exchange") == 1
    assert operators.index("Exchange") < operators.index("Generate")


def test_ranking_applies_window_group_limit_before_shuffle(plan_of):
    assert (
        get_plan_operators(plan_of("mortality_ranking")).count("WindowGroupLimit") == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_summary",
        "read_municipal_files",
        "atomic_batches",
        "case_death_lag",
        "deaths_as_known",
        "municipality_history",
        "municipality_name_variants",
        "reports_with_record_in_force",
    ],
)
def test_plan_has_no_python_udf_single_partition_or_cross_join(plan_of, name):
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["municipality_history", "national_revisions", "reports_with_record_in_force"],
)
def test_only_partition_boundary_keys_are_aggregated(plan_of, name):
    plan = plan_of(name)
    assert (
        get_plan_operators(plan).count("Scan")
        == get_plan_operators(plan).count("Exchange")
        == 2
    )
    assert re.search(r"Condition : .*(xxhash64|_may_span)", plan)


def test_audit_scans_and_hashes_each_file_once(spark, given_dir, plan_of):
    files_df = read_table(spark, str(given_dir), "municipal_files")
    plan = get_formatted_plan(compute_file_stats(parse_csv_texts(files_df, MUNICIPAL)))
    assert (
        get_plan_operators(plan).count("Scan"),
        plan.count("sha2("),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    assert "csv_text" not in plan_of("audit_feed_files")


@pytest.mark.parametrize(
    ("versions", "table"),
    [(national_versions, "national_files"), (municipal_versions, "municipal_files")],
)
def test_files_are_shuffled_once_before_exploding_into_lines(
    spark, given_dir, versions, table
):
    operators = get_plan_operators(
        get_formatted_plan(versions(read_table(spark, str(given_dir), table)))
    )
    assert operators.count("Exchange") == operators.count("Scan") == 1
    assert operators.index("Exchange") < operators.index("Generate")


def test_overlapping_sheets_are_shuffled_in_wide_format(spark, given_dir):
    lines_df = parse_csv_texts(
        read_table(spark, str(given_dir), "municipal_files"), MUNICIPAL
    ).records()
    assert "posexplode" not in get_formatted_plan(
        clean_overlapping_lines(stage(lines_df))
    )
