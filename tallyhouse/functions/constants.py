"""Helpers that pass long lists of literals or names to Spark in one call, not one per element."""

import json
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array of any length from two plan nodes, which Spark constant-folds to a literal."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def is_in_strings(column: str, values: Iterable[str]) -> Column:
    """Build an IN predicate over the given strings."""
    literals = (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return F.expr(f"{quoted(column)} IN ({', '.join(literals)})")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate over the given dates. Supports predicate pushdown."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"{quoted(column)} IN ({literals})" if literals else "false")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
