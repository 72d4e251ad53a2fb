"""Tests for reading sheets and CSV files. The malformed files used here are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.folders import Folder
from tallyhouse.plans.deliveries.queries import read_municipal_files
from tallyhouse.plans.municipal.cleaning import clean_municipal
from tallyhouse.session import session_settings
from tallyhouse.sources.csv_files import scan_csv, read_folder
from tallyhouse.sources.deliveries import parse_csv_texts
from tallyhouse.sources.feeds import LABEL_COLUMNS, MUNICIPAL, NATIONAL
from tallyhouse.sources.tables import read_table
from tests.helpers import make_df, rows_of

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "400",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["total"], "neither a label nor a day"),
        (["d_2_30_2020"], "neither a label nor a day"),
        (["1/5/2020", "d_01_05_2020"], "the same day"),
    ],
)
def test_invalid_sheet_column_raises_regardless_of_year(spark, columns, complaint):
    schema = ", ".join(
        f"`{name}` string" for name in ["line_no", *LABEL_COLUMNS, *columns]
    )
    with pytest.raises(ValueError, match=complaint):
        clean_municipal(make_df(spark, schema, []), 2021)


def test_strict_mode_raises_on_non_date_header(spark, odd_dir, empty_dir):
    with pytest.raises(ValueError, match="not a date"):
        read_municipal_files(spark, str(odd_dir), strict=True)
    assert read_municipal_files(spark, str(empty_dir), strict=True).isEmpty()


@pytest.mark.parametrize("mark", ["", "\ufeff", "ï»¿"])
def test_scan_csv_numbers_lines_across_files_and_partitions(spark, tmp_path, mark):
    for name, numbers in {"b.csv": range(301, 900), "a.csv": range(1, 301)}.items():
        body = "".join(f'{n},"say ""é"""\n' for n in numbers)
        (tmp_path / name).write_text(f"{mark}n,text\n{body}", encoding="utf-8")
    with session_settings(spark, SMALL_PARTITION_CONF):
        scanned_df = scan_csv(spark, str(tmp_path))
    expected = [(n, str(n), 'say "é"') for n in range(1, 900)]
    assert rows_of(scanned_df, "line_no", "n", "text") == expected


def test_scan_csv_supports_custom_encoding_and_multiline_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('name\n"Petén\nSur"\nSololá\n'.encode("latin-1"))
    scanned_df = scan_csv(spark, str(tmp_path), encoding="ISO-8859-1", multi_line=True)
    assert rows_of(scanned_df) == [("Petén\nSur", 1), ("Sololá", 2)]


def test_same_named_files_in_different_subfolders_get_distinct_line_numbers(
    spark, tmp_path
):
    for day in (2, 1):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "feed.csv").write_text(f"n\n{day}a\n{day}b\n")
    assert rows_of(scan_csv(spark, str(tmp_path))) == [
        ("1a", 1),
        ("1b", 2),
        ("2a", 3),
        ("2b", 4),
    ]


def test_read_folder_reads_or_rejects_every_file_recursively(spark, tmp_path):
    valid_csv = ",".join(NATIONAL.columns) + "\n1/1/2021,GT,,,1,1,1,1\n"
    files = dict.fromkeys(
        ["a.csv", "_b.csv", "1/feed.csv", "2/deep/feed.csv", ".old/c.csv"], valid_csv
    )
    for name, text in {**files, "3/feed.csv": "<html>", "4/feed.csv": ""}.items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_text(text)
    delivery = read_folder(spark, f"{tmp_path}/in box/", NATIONAL)
    assert rows_of(delivery.records(), "file_name", "line_no") == [
        (name, 2) for name in ("1/feed.csv", "2/deep/feed.csv", "a.csv")
    ]
    assert rows_of(delivery.refused_files(), "file_name", "status") == [
        (".old/c.csv", "hidden"),
        ("3/feed.csv", "missing_column"),
        ("4/feed.csv", "empty"),
        ("_b.csv", "hidden"),
    ]


def test_rejected_file_names_preserve_special_characters(spark, tmp_path):
    files = {"a b+c.csv": "", "c 100%.csv": "<html>"}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    rejected_df = read_folder(spark, str(tmp_path), NATIONAL).refused_files()
    expected = [("a b+c.csv", "empty"), ("c 100%.csv", "missing_column")]
    assert rows_of(rejected_df, "file_name", "status") == expected


@pytest.mark.parametrize("feed", [NATIONAL, MUNICIPAL], ids=lambda feed: feed.name)
def test_partitioned_read_matches_whole_file_parsing(spark, odd_dir, tmp_path, feed):
    table_name = f"{feed.name}_files"
    for row in pq.read_table(odd_dir / f"{table_name}.parquet").to_pylist():
        (tmp_path / str(row["file_id"])).write_bytes((row["csv_text"] or "").encode())
    with session_settings(spark, SMALL_PARTITION_CONF):
        folder_delivery = read_folder(spark, str(tmp_path), feed)
    table_delivery = parse_csv_texts(read_table(spark, str(odd_dir), table_name), feed)

    file_id = F.col("file_name").cast("bigint")
    columns = ["line_no", "line", "fields", "malformed", "short"]
    actual_df = folder_delivery.data_lines()
    expected_df = table_delivery.data_lines()
    assert rows_of(actual_df, file_id, *columns) == rows_of(
        expected_df, "file_id", *columns
    )
    actual_df = folder_delivery.refused_files()
    expected_df = table_delivery.refused_files()
    assert rows_of(actual_df, file_id) == rows_of(expected_df, "file_id")


def test_folder_listing_does_not_spawn_process_per_file(spark, tmp_path):
    def get_child_page_faults() -> int:
        jvm_stat_path = spark._jvm.java.io.File("/proc/self/stat").getCanonicalPath()
        return int(Path(jvm_stat_path).read_text().rpartition(")")[2].split()[8])

    for n in range(500):
        (tmp_path / f"{n}.csv").touch()
    (tmp_path / "empty").mkdir()
    faults_before = get_child_page_faults()
    files_df = Folder(spark, str(tmp_path)).files()
    assert get_child_page_faults() - faults_before < 500 * 10
    assert files_df.count() == 500


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    file_names = sorted(f"{n}.csv" for n in range(10 * parallelism))
    for name in file_names:
        (tmp_path / name).write_text(
            ",".join(NATIONAL.columns) + f"\n1/1/2021,GT,{name},,1,1,1,1"
        )
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        delivery = read_folder(spark, str(tmp_path), NATIONAL)
    assert len(delivery.lines.inputFiles()) <= parallelism
    expected = [(name, 2, name) for name in file_names]
    assert rows_of(delivery.records(), "file_name", "line_no", "country") == expected
