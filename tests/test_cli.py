"""End-to-end CLI tests, from a settings file and CSV directories to the output tables."""

import json
import sqlite3
from contextlib import closing
from datetime import date

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.warehouse.tables import TABLES, Warehouse
from tallyhouse.settings import read_settings
from tests.helpers import rows_of
from tests.sample_feeds import MUNICIPAL_CSV, MUNICIPALITY_ROWS, NATIONAL_CSV


@pytest.fixture
def settings_file(tmp_path):
    # The HTML error page and the line with an unclosed quote are synthetic.
    file_contents = {
        "national/1.csv": NATIONAL_CSV.replace("\n", "\r\n"),
        "national/2.csv": "<html>gone</html>",
        "municipal/1.csv": "\ufeff" + MUNICIPAL_CSV + 'Petén,17,"Sayaxché\n',
        "municipal/2.csv": MUNICIPAL_CSV.replace(",9,1,", ",9,8,"),
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())

    def write_settings(**overrides) -> str:
        folders = {
            f"{feed}_folder": str(tmp_path / feed) for feed in ("national", "municipal")
        }
        defaults = {
            **folders,
            "target": str(tmp_path / "warehouse"),
            "year": 2021,
            "batch_size": 2,
        }
        (tmp_path / "settings.json").write_text(json.dumps(defaults | overrides))
        return str(tmp_path / "settings.json")

    return write_settings


def test_load_into_live_database(spark, settings_file, tmp_path, capsys):
    path = str(tmp_path / "live.db")
    database = {
        "module": "sqlite3",
        "arguments": {"database": path},
        "generated_key_type": "INTEGER",
    }
    main(["load", settings_file(live_database=database)])
    assert "|total|20|18|10|1|" in capsys.readouterr().out.replace(" ", "")
    with closing(sqlite3.connect(path)) as connection:
        assert (
            connection.execute("SELECT * FROM municipio").fetchall()
            == MUNICIPALITY_ROWS
        )


def test_load_applies_country_specific_rules_from_settings(
    spark, settings_file, tmp_path
):
    header = NATIONAL_CSV.splitlines()[0]
    daily_lines = [
        "01,GT,,,1,,1,7",
        "02,GT,,,2,10,0,7",
        "03,GT,,,,n/a,1,",
        "03,GT,,,9,99,9,99",
    ]
    (tmp_path / "national/3.csv").write_text("\n2021-03-".join([header, *daily_lines]))
    (tmp_path / "municipal/3.csv").write_text(
        "departamento,codigo_departamento,municipio,codigo_municipio,poblacion,"
        "2021-03-01,2021-03-02,2021-03-03\n"
        "Uno,1,A,1,9,1,2,3\nMas,23,B,2,9,4,5,6\nOut,24,C,3,9,7,8,9"
    )
    rules = {"missing": "fill", "department_codes": [1, 23], "capital_code": 23}
    (tmp_path / "national/1.csv").write_text(header)
    main(["load", settings_file(**rules, date_format="yyyy-MM-dd", batch_size=1)])
    # The first day has no earlier cumulative total to forward-fill from, so its batch fails.
    assert rows_of(Warehouse(spark, str(tmp_path / "warehouse")).read(TABLES[-1])) == [
        (1, date(2021, 3, 2), 2, 10, 0, 7, 5, 2),
        (2, date(2021, 3, 3), 0, 10, 1, 7, 6, 3),
    ]


@pytest.mark.parametrize(
    "mistake",
    [
        *({"batchsize": 5}, {"batch_size": 0}, {"year": "2021"}, {"missing": "zero"}),
        *(
            {"department_codes": [1]},
            {"capital_code": 23},
            {"date_format": "d MMM yyyy"},
        ),
    ],
)
def test_error_message_names_invalid_setting(spark, settings_file, capsys, mistake):
    with pytest.raises(SystemExit):
        main(["load", settings_file(**mistake)])
    assert next(iter(mistake)) in capsys.readouterr().err


def test_password_is_read_from_environment_and_hidden_from_repr(
    spark, settings_file, monkeypatch
):
    # Dummy password, used only in this test.
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "open sesame")
    database = {
        "url": "jdbc:example",
        "properties": {"password": "${WAREHOUSE_PASSWORD}"},
    }
    job = read_settings(spark, "file://" + settings_file(database=database))
    assert job.database.properties == {"password": "open sesame"}
    assert "sesame" not in repr(job)


def test_query_accepts_arguments_and_writes_output(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    arguments = ["--set", "country=NA", "--set", "year=2022", "--output", output_path]
    main(["query", "clean_national", str(odd_dir), *arguments])
    assert {
        day.year for (day,) in rows_of(spark.read.parquet(output_path), "date_reported")
    } == {2022}


def test_show_finds_quarantine_table_by_name(spark, odd_dir, tmp_path, capsys):
    main(["query", "national_rejects", str(odd_dir), "--set", f"target={tmp_path}"])
    main(["show", str(tmp_path)])
    assert "national_rejects: `line_no` bigint" in capsys.readouterr().out
    main(["show", str(tmp_path), "national_rejects"])
    assert "who_region" in capsys.readouterr().out


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("daily_summary ") for line in lines)
    assert all(len(line.split()) > 3 for line in lines)
