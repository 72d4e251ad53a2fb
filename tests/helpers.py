"""Helpers for building small test inputs and comparing results against DuckDB."""

import io
import re
from collections.abc import Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_formatted_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan before execution."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(plan: str) -> list[str]:
    """Return a plan's operator names in execution order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    actual, expected = result.toArrow(), run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name
