"""Clean and unpivot the sheet into one typed row per department, municipality and day.

The rules apply in this order:

1. A line must have valid names, digit-only codes and population, and a known department code.
2. Only lines with the most frequent code for their raw department name are kept.
3. Lines with the same two codes are deduplicated, keeping the first for each day.
4. Cells are validated last, so an invalid first cell drops its day even if a later one is valid.

Cells stay in arrays until the last step, so every shuffle moves one row per line rather than one
per cell. The functions expect lines in the format returned by ``pack_day_columns`` or
``Delivery.records``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.defaults import DEPARTMENT_CODES, YEAR
from tallyhouse.functions.cells import parse_digits, is_digits, whole_number
from tallyhouse.functions.conditions import any_of, first_matching_condition
from tallyhouse.functions.dates import in_year
from tallyhouse.functions.names import is_valid_name
from tallyhouse.operators.aggregates import keep_first, keep_modal_rows
from tallyhouse.operators.columns import cast_integers, upper_case, with_computed_once
from tallyhouse.sources.sheet import get_day_columns, build_days_array, pack_day_columns

PLACE_KEY = ("codigo_departamento", "codigo_municipio")
NAME_COLUMNS = ("departamento", "municipio")
DEATH_COLUMNS = {
    "codigo_departamento": "bigint",
    "departamento": "string",
    "codigo_municipio": "bigint",
    "municipio": "string",
    "poblacion": "bigint",
    "fecha": "date",
    "muertes": "bigint",
}

_MAX_DAYS_PER_YEAR = 366


def clean_municipal(
    sheet: DataFrame,
    year: int | None = YEAR,
    code_range: Sequence[int] = DEPARTMENT_CODES,
) -> DataFrame:
    """Clean one year of the wide sheet, or all years if ``year`` is None."""
    lines = clean_lines(
        pack_day_columns(sheet, year), code_range, len(get_day_columns(sheet, year))
    )
    return daily_deaths(lines, build_days_array(sheet, year)).select(*DEATH_COLUMNS)


def first_invalid_label(code_range: Sequence[int] = DEPARTMENT_CODES) -> Column:
    """Return the name of a raw line's first label that fails rule 1, or null if all pass."""
    department_code = parse_digits(F.col("codigo_departamento"))
    return first_matching_condition(
        department_code=~any_of([department_code.between(*code_range)]),
        department_name=~is_valid_name("departamento"),
        municipality_name=~is_valid_name("municipio"),
        municipality_code=~is_digits(F.col("codigo_municipio")),
        population=~is_digits(F.col("poblacion")),
    )


def filter_valid_lines(
    lines: DataFrame, code_range: Sequence[int] = DEPARTMENT_CODES
) -> DataFrame:
    """Keep lines with valid labels (rule 1) and cast their codes and population to integers."""
    return cast_integers(
        lines.filter(first_invalid_label(code_range).isNull()),
        [*PLACE_KEY, "poblacion"],
    )


def filter_modal_code_lines(
    lines: DataFrame, code_range: Sequence[int] = DEPARTMENT_CODES
) -> DataFrame:
    """Keep valid lines with the most frequent code for their department name (rules 1 and 2)."""
    return keep_modal_rows(
        filter_valid_lines(lines, code_range), ["departamento"], "codigo_departamento"
    )


def clean_lines(
    lines: DataFrame,
    code_range: Sequence[int] = DEPARTMENT_CODES,
    n_days: int = _MAX_DAYS_PER_YEAR,
) -> DataFrame:
    """Validate, deduplicate and standardise lines that cover the same days.

    Only lines that yield a cleaned row are returned. They are partitioned by place, finely enough
    for a task to sort its exploded rows. Pass ``n_days`` if the lines span more than a year.
    """
    row_weight = max(n_days, _MAX_DAYS_PER_YEAR)
    compacted = lines.withColumns(
        {"cells": _concat_cells(), "_has_valid": has_valid_cell()}
    )
    deduplicated = keep_first(
        filter_modal_code_lines(compacted, code_range),
        PLACE_KEY,
        ["line_no"],
        row_weight,
    )
    valid_lines = deduplicated.filter("_has_valid").drop("_has_valid")
    return standardise_lines(valid_lines.withColumn("cells", F.split("cells", ",")))


def clean_lines_per_file(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Like ``clean_lines``, but per file. Lines already partitioned by file are not shuffled.

    Window partitions are bounded in size because each file arrived as a single string value.
    """
    code = F.col("codigo_departamento")
    modal_code = F.mode(code, deterministic=True).over(
        Window.partitionBy(*file_key, "departamento")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*file_key, *PLACE_KEY).orderBy("line_no")
    )
    modal_lines = (
        filter_valid_lines(lines)
        .withColumn("_agreed", modal_code)
        .filter(code == F.col("_agreed"))
    )
    deduplicated = (
        modal_lines.withColumn("_turn", row_number)
        .filter(F.col("_turn") == 1)
        .drop("_agreed", "_turn")
    )
    return standardise_lines(deduplicated)


def clean_overlapping_lines(
    lines: DataFrame, year: int = YEAR, code_range: Sequence[int] = DEPARTMENT_CODES
) -> DataFrame:
    """Like ``clean_lines``, but for one year of lines that each have their own ``days`` array.

    A cell is set to null if its day is in another year or is covered by an earlier line for the
    same place. Lines with identical days are deduplicated first, which reduces heavily duplicated
    places before the shuffle. The days covered by the remaining lines are tracked in a bitmask.
    """
    day_numbers = F.transform(
        "days", lambda day: F.when(in_year(day, year), F.dayofyear(day))
    )
    year_lines = filter_modal_code_lines(lines, code_range).filter(
        F.exists("days", lambda d: in_year(d, year))
    )
    bitmasks = {
        f"_bits_{word_index}": _day_bitmask("_numbers", word_index)
        for word_index in range(366 // 64 + 1)
    }
    year_lines = (
        standardise_lines(year_lines)
        .withColumn("_numbers", day_numbers)
        .withColumns(bitmasks)
    )
    deduplicated = keep_first(
        year_lines.drop("_numbers"), [*PLACE_KEY, *bitmasks], ["line_no"]
    )

    place_window = Window.partitionBy(*PLACE_KEY).orderBy("line_no")
    preceding_window = place_window.rowsBetween(Window.unboundedPreceding, -1)
    covered_mask = F.array(
        *(F.zeroifnull(F.bit_or(name).over(preceding_window)) for name in bitmasks)
    )

    def null_if_covered(day_number: Column, cell: Column) -> Column:
        return F.when(
            F.bit_get(F.col("_taken")[F.shiftright(day_number, 6)], day_number % 64)
            == 0,
            cell,
        )

    with_coverage = deduplicated.withColumn("_taken", covered_mask)
    masked_lines = with_computed_once(
        with_coverage, "cells", F.zip_with(day_numbers, "cells", null_if_covered)
    )
    return masked_lines.filter(F.array_max("cells") >= 0).drop("_taken", *bitmasks)


def standardise_lines(lines: DataFrame) -> DataFrame:
    """Convert names to upper case and parse cells as integers; non-integer cells become null."""
    return upper_case(lines, NAME_COLUMNS).withColumn(
        "cells", F.transform("cells", whole_number)
    )


def explode_daily_cells(lines: DataFrame, days: Column) -> DataFrame:
    """Explode each line into one row per day, with the day as ``fecha`` and cell as ``muertes``."""
    # With an inner explode, Spark would recompute the array just to check that it is non-empty.
    cells = lines.select("*", F.posexplode_outer("cells").alias("_index", "muertes"))
    label_columns = [name for name in lines.columns if name not in ("days", "cells")]
    day = days[F.col("_index")].alias("fecha")
    return cells.dropna(subset=["_index"]).select(*label_columns, day, "muertes")


def daily_deaths(lines: DataFrame, days: Column) -> DataFrame:
    """Explode ``standardise_lines`` output into one row per non-negative count (rule 4)."""
    return explode_daily_cells(lines, days).filter("muertes >= 0")


def has_valid_cell() -> Column:
    """Check whether any cell of a raw line passes rule 4, short-circuiting on the first match."""
    return any_of([F.exists("cells", lambda cell: whole_number(cell) >= 0)])


def _concat_cells() -> Column:
    """Join the raw cells with commas. Cells containing a comma are non-numeric and are blanked.

    A task may buffer all the lines it scans for the shuffle. A short cell takes 16 bytes in an
    array but only about two in this string.
    """
    blanked = F.transform("cells", lambda cell: F.when(~cell.contains(","), cell))
    # Searching the whole line is much cheaper than checking each cell.
    has_comma = F.array_join("cells", "").contains(",")
    return F.array_join(F.when(has_comma, blanked).otherwise(F.col("cells")), ",", "")


def _day_bitmask(day_numbers_column: str, word_index: int) -> Column:
    """Build a 64-bit mask of the array's day numbers, starting at day ``64 * word_index``."""

    def set_bit(mask: Column, day_number: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), day_number % 64)
        return F.when(
            F.shiftright(day_number, 6) == word_index, mask.bitwiseOR(bit)
        ).otherwise(mask)

    return F.aggregate(day_numbers_column, F.lit(0).cast("bigint"), set_bit)
