"""Test parsing and validation of individual values. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse.functions import cells, csv_text, dates, names
from tallyhouse.functions.constants import is_in_strings
from tests.helpers import make_df

CELL = "cell"


def evaluate_expression(spark, expression, texts, column=CELL) -> dict:
    df = make_df(spark, f"{column} string", [(text,) for text in texts])
    return dict(df.select(column, expression).collect())


def test_missing_tokens_require_exact_case_sensitive_match(spark):
    expected = dict.fromkeys([None, *cells.MISSING_TOKENS], True)
    expected |= dict.fromkeys(["Na", "  ", "NA ", "none", "0"], False)
    assert evaluate_expression(spark, cells.is_missing(CELL), expected) == expected


def test_na_country_code_is_not_treated_as_missing(spark):
    expected = {"NA": False, "na": True}
    assert (
        evaluate_expression(
            spark, cells.is_missing("country_code"), expected, "country_code"
        )
        == expected
    )


def test_custom_tokens_support_quotes_and_backslashes(spark):
    expected = {"n'a": True, "\\N": True, "N": False}
    assert (
        evaluate_expression(spark, is_in_strings(CELL, ["n'a", "\\N"]), expected)
        == expected
    )


def test_parses_digit_strings(spark):
    expected = {"007": 7, "9" * 18: int("9" * 18)}
    expected |= dict.fromkeys([None, "", "-1", "+3", " 4", "1.0", "7\n", "٣", "0" * 19])
    assert (
        evaluate_expression(spark, cells.parse_digits(F.col(CELL)), expected)
        == expected
    )


def test_parses_integers(spark):
    expected = {
        "0": 0,
        "-0": 0,
        "-2": -2,
        " +3 ": 3,
        "1.00": 1,
        "4400218836": 4400218836,
    }
    expected |= dict.fromkeys(
        [None, "", "1.", ".0", "1.5", "1e3", "\t6", "7\n", "- 1", "9" * 19]
    )
    assert (
        evaluate_expression(spark, cells.whole_number(F.col(CELL)), expected)
        == expected
    )


def test_parses_feed_dates(spark):
    expected = {
        "1/5/2021": date(2021, 1, 5),
        "01/05/2021": date(2021, 1, 5),
        "2/29/2020": date(2020, 2, 29),
        "1/1/1900": date(1900, 1, 1),
        "12/31/2199": date(2199, 12, 31),
    }
    expected |= dict.fromkeys(
        [None, "2/29/2021", "13/1/2021", "0/1/2021", "1/5/21", "2021-01-05"]
    )
    expected |= dict.fromkeys(["12/31/1899", "1/1/2200", " 1/5/2021", "1/5/2021\n"])
    assert (
        evaluate_expression(spark, dates.parse_date_lenient(F.col(CELL)), expected)
        == expected
    )


def test_supports_custom_date_formats(spark):
    formats = ["yyyy-MM-dd", "d.M.yy", "yyyyMMdd"]
    expected = dict.fromkeys(
        ["2021-01-05", "5.1.21", "05.01.21", "20210105"], date(2021, 1, 5)
    )
    expected |= dict.fromkeys(
        ["2021-1-5", "5x1x21", "30.2.21", "1/5/2021", "1899-01-05", ""]
    )
    assert (
        evaluate_expression(
            spark, dates.parse_date_lenient(F.col(CELL), formats), expected
        )
        == expected
    )
    assert {text: dates.parse_date_text(text, formats) for text in expected} == expected
    formatted_date = dates.format_date(
        dates.parse_date_strict(F.col(CELL), formats), "dd/MM/yyyy"
    )
    assert evaluate_expression(spark, formatted_date, ["5.1.21"]) == {
        "5.1.21": "05/01/2021"
    }


def test_strict_date_parsing_preserves_nulls_and_raises_on_invalid_input(spark):
    parsed_date = dates.parse_date_strict(F.col(CELL))
    expected = {"1/5/2021": date(2021, 1, 5), None: None}
    assert evaluate_expression(spark, parsed_date, expected) == expected
    with pytest.raises(SparkRuntimeException, match="date: total"):
        evaluate_expression(spark, parsed_date, ["total"])


def test_hours_between_ignores_daylight_saving_time(spark):
    row = (date(2021, 3, 14), datetime(2021, 3, 15, 0, 30))
    df = make_df(spark, "day date, moment timestamp_ntz", [row])
    assert df.select(dates.hours_between(df.day, df.moment)).first()[0] == 24.5


def test_month_starts_crosses_year_boundary():
    assert dates.month_starts("2020-12", "2021-01") == [
        date(2020, 12, 1),
        date(2021, 1, 1),
    ]


def test_validates_names(spark):
    expected = dict.fromkeys(["Petén", "SAN\u00a0JUAN", " Güe 2\n", "  "], True)
    expected |= dict.fromkeys(
        [None, " ", "NA", "San-José", "A_1", "Pete\u0301n", "à"], False
    )
    assert evaluate_expression(spark, names.is_valid_name(CELL), expected) == expected


def test_normalizes_names(spark):
    expected = {" ÁÉÍ óú\u00a0Üñ": "aeiouun", "  ": ""}
    assert (
        evaluate_expression(spark, names.normalize_name(F.col(CELL)), expected)
        == expected
    )


def test_splits_csv_fields(spark):
    expected = {
        "a, b,": ["a", " b", ""],
        '"a,b","",c': ["a,b", "", "c"],
        '"""","say ""hi""",$1\\': ['"', 'say "hi"', "$1\\"],
        ',"x",': ["", "x", ""],
    }
    expected |= dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', '"a" ,b', '"""'])
    assert (
        evaluate_expression(spark, csv_text.split_fields(F.col(CELL)), expected)
        == expected
    )


def test_splits_very_long_csv_lines(spark):
    expected = {",".join(['"a"'] * 50_000): 50_000, '"' + 'x""' * 100_000 + '"': 1}
    assert (
        evaluate_expression(spark, F.size(csv_text.split_fields(F.col(CELL))), expected)
        == expected
    )
