"""DuckDB SQL equivalents of the cell parsing and validation rules, for reference queries in tests.

Each function takes and returns a SQL expression.
"""

from tallyhouse.functions.cells import get_missing_tokens

INT_MAX = 2147483647
WHITE_SPACE = r"\t-\r\x{85}\p{Z}"


def missing(cell: str, column_name: str | None = None) -> str:
    """Check whether the cell is null or a missing-value token."""
    tokens = ", ".join(
        f"'{token}'" for token in get_missing_tokens(column_name or cell)
    )
    return f"({cell} IS NULL OR {cell} IN ({tokens}))"


def null_if_missing(cell: str, column_name: str | None = None) -> str:
    """Replace missing-value tokens with null."""
    return f"CASE WHEN NOT {missing(cell, column_name)} THEN {cell} END"


def digits(*cells: str) -> str:
    """Check whether every cell contains only digits."""
    predicates = (
        f"coalesce(regexp_full_match({cell}, '[0-9]{{1,18}}'), false)" for cell in cells
    )
    return f"({' AND '.join(predicates)})"


def parse_integer(cell: str) -> str:
    """Parse the cell as an integer, returning null if invalid."""
    return rf"try_cast(regexp_extract({cell}, '^ *([+-]?[0-9]{{1,18}})(\.0+)? *$', 1) AS BIGINT)"


def parse_feed_date(cell: str) -> str:
    """Parse the cell as an M/d/yyyy date, returning null if invalid."""
    pattern = "[0-9][0-9]?/[0-9][0-9]?/(19|20|21)[0-9][0-9]"
    parsed = f"try_strptime({cell}, '%m/%d/%Y')::DATE"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN {parsed} END"


def has_only_name_chars(cell: str) -> str:
    """Check whether the cell contains only characters allowed in names."""
    return f"regexp_full_match({cell}, '[A-Za-z0-9áéíóúüñÁÉÍÓÚÜÑ{WHITE_SPACE}]+')"


def is_valid_name(cell: str) -> str:
    """Check whether the cell is a valid name."""
    return f"(NOT {missing(cell)} AND {has_only_name_chars(cell)})"


def normalize_name(name: str) -> str:
    """Lowercase a name and remove accents and whitespace."""
    unaccented = f"translate(lower({name}), 'áéíóúüñ', 'aeiouun')"
    return f"regexp_replace({unaccented}, '[{WHITE_SPACE}]', '', 'g')"
