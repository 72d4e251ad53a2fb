"""Data quality reports on the sheet's rejected lines, invalid cells, conflicts and gaps."""

from calendar import isleap
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.defaults import YEAR
from tallyhouse.functions.cells import parse_digits, is_missing, whole_number
from tallyhouse.functions.constants import constant_array
from tallyhouse.functions.dates import in_year
from tallyhouse.operators.aggregates import group_mode, keep_first
from tallyhouse.operators.columns import upper_case
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.municipal.cleaning import (
    NAME_COLUMNS,
    PLACE_KEY,
    filter_modal_code_lines,
    explode_daily_cells,
    has_valid_cell,
    first_invalid_label,
    filter_valid_lines,
)
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.feeds import LABEL_COLUMNS
from tallyhouse.sources.sheet import build_days_array, pack_day_columns


def find_rejected_lines(sheet: DataFrame) -> DataFrame:
    """Return the raw lines that fail label validation, with the rejection ``reason``.

    Lines with a minority code also get their department's most frequent code as ``expected_code``.
    """
    modal_codes = group_mode(
        filter_valid_lines(sheet), ["departamento"], "codigo_departamento"
    )
    lines = lookup(
        sheet, modal_codes.toDF("departamento", "_winner"), ["departamento"], "left"
    )
    invalid_label = first_invalid_label()
    has_minority_code = invalid_label.isNull() & (
        parse_digits(F.col("codigo_departamento")) != F.col("_winner")
    )
    flagged = lines.withColumns(
        {
            "reason": F.when(has_minority_code, "minority_code").otherwise(
                invalid_label
            ),
            "expected_code": F.when(has_minority_code, F.col("_winner")),
        }
    )
    return flagged.filter(F.col("reason").isNotNull()).drop("_winner")


def count_department_code_votes(sheet: DataFrame) -> DataFrame:
    """Count valid lines per department name and code, flagging the modal code and ties for it."""
    grouped = filter_valid_lines(sheet.select(*LABEL_COLUMNS)).groupBy(
        "departamento", "codigo_departamento"
    )
    # Each window partition has at most one row per department code.
    name_window = Window.partitionBy("departamento")
    votes = F.col("votes")
    n_tied = F.count("*").over(name_window.orderBy(votes).rangeBetween(0, 0))
    return grouped.agg(F.count("*").alias("votes")).withColumns(
        {
            "wins": F.row_number().over(
                name_window.orderBy(votes.desc(), "codigo_departamento")
            )
            == 1,
            "tied": (votes == F.max(votes).over(name_window)) & (n_tied > 1),
        }
    )


def count_cell_outcomes(sheet: DataFrame, year: int = YEAR) -> DataFrame:
    """Count cells by cleaning outcome per department and day, for lines with accepted labels."""
    places = (
        filter_modal_code_lines(pack_day_columns(sheet, year))
        .groupBy(*PLACE_KEY)
        .agg(
            F.min_by("cells", "line_no").alias("cells"),
            (F.count("*") - 1).alias("repeats"),
        )
    )
    cells = explode_daily_cells(places, build_days_array(sheet, year)).withColumns(
        {"missing": is_missing("muertes"), "number": whole_number(F.col("muertes"))}
    )
    missing = F.col("missing")
    number = F.col("number")
    return cells.groupBy("codigo_departamento", "fecha").agg(
        F.sum("repeats").alias("n_repeated"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(~missing & number.isNull()).alias("n_unreadable"),
        F.count_if(number < 0).alias("n_negative"),
        F.count_if(number >= 0).alias("n_kept"),
    )


def dimension_conflicts(sheet: DataFrame, year: int = YEAR) -> DataFrame:
    """Find codes with conflicting attributes; ``breaks_key`` marks conflicts left after cleaning."""
    lines = upper_case(
        filter_modal_code_lines(pack_day_columns(sheet, year)), NAME_COLUMNS
    )
    labels = checkpoint(
        lines.select("line_no", *LABEL_COLUMNS, has_valid_cell().alias("has_deaths"))
    )
    # A line produces dimension rows only if it is the first for its place and has a valid cell.
    first_lines = keep_first(labels, PLACE_KEY, ["line_no"]).withColumnRenamed(
        "has_deaths", "offered"
    )
    flagged = (
        labels.drop("has_deaths")
        .withColumn("offered", F.lit(False))
        .unionByName(first_lines)
    )
    department_conflicts = _find_conflicts(
        flagged, "codigo_departamento", "departamento", []
    )
    municipality_conflicts = _find_conflicts(
        flagged, "codigo_municipio", "municipio", ["codigo_departamento", "poblacion"]
    )
    return department_conflicts.unionByName(municipality_conflicts)


def find_reporting_gaps(deaths: DataFrame, year: int = YEAR) -> DataFrame:
    """Find each place's maximal runs of consecutive days in the year without a cleaned row."""

    def find_gap_boundaries(offset: int) -> Column:
        return F.filter(
            "lacking",
            lambda day, i: ~F.get("lacking", i + offset).eqNullSafe(day + offset),
        )

    runs = F.arrays_zip(
        find_gap_boundaries(-1).alias("first"), find_gap_boundaries(1).alias("last")
    )
    gaps = _find_missing_days(deaths, year).select(*PLACE_KEY, F.inline(runs))
    year_start = F.lit(date(year, 1, 1))
    return gaps.select(
        *PLACE_KEY,
        F.date_add(year_start, "first").alias("gap_start"),
        F.date_add(year_start, "last").alias("gap_end"),
        (F.col("last") - F.col("first") + 1).alias("n_days"),
    )


def _find_missing_days(deaths: DataFrame, year: int) -> DataFrame:
    """Return the sorted missing days (``lacking``) of each place with a row in the year.

    1 January is day 0. Days are aggregated into bitmasks, so a task holds six integers per place
    and does not need to sort rows.
    """
    day = F.datediff("fecha", F.lit(date(year, 1, 1)))
    days = range(365 + isleap(year))
    mask_ranges = {f"_bits_{start}": days[start : start + 64] for start in days[::64]}

    def build_bitmask(day_range: range) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), day - day_range[0])
        return F.bit_or(
            F.when(day.between(day_range[0], day_range[-1]), bit).otherwise(0)
        )

    def get_unset_days(name: str, day_range: range) -> Column:
        return F.filter(
            constant_array(day_range, "int"),
            lambda n: F.bit_get(name, n - day_range[0]) == 0,
        )

    places = deaths.filter(in_year(F.col("fecha"), year)).groupBy(*PLACE_KEY)
    reported = places.agg(
        *(
            build_bitmask(day_range).alias(name)
            for name, day_range in mask_ranges.items()
        )
    )
    missing_days = F.concat(
        *(get_unset_days(name, day_range) for name, day_range in mask_ranges.items())
    )
    return reported.select(*PLACE_KEY, missing_days.alias("lacking"))


def _find_conflicts(
    lines: DataFrame, code_column: str, name_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Find the conflicts in one dimension, using ``name_column`` as its table name."""
    variant_columns = [name_column, *attributes]
    variants = lines.groupBy(F.col(code_column).alias("codigo"), *variant_columns).agg(
        F.min("line_no").alias("line_no"), F.bool_or("offered").alias("offered")
    )
    column_by_flag = {
        "name_differs": name_column,
        "department_differs": "codigo_departamento",
        "population_differs": "poblacion",
    }
    codes = variants.groupBy("codigo").agg(
        F.count("*").alias("n_variants"), F.min("line_no").alias("first_line_no")
    )
    conflicts = lookup(variants, codes.filter("n_variants > 1"), ["codigo"])
    is_later = F.col("line_no") > F.col("first_line_no")
    return conflicts.groupBy(
        F.lit(name_column).alias("table_name"), "codigo", "n_variants"
    ).agg(
        *(
            (
                F.min(column) != F.max(column)
                if column in variant_columns
                else F.lit(False)
            ).alias(flag)
            for flag, column in column_by_flag.items()
        ),
        F.min("line_no").alias("first_line_no"),
        F.min(F.when(is_later, F.col("line_no"))).alias("clash_line_no"),
        (F.count_if("offered") > 1).alias("breaks_key"),
    )
