"""Small test inputs for the corpus jobs. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

TEXT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 ½ ²!",
    "It's   JOHN'S, isn't it?\r\n\r\n  We'll  see.  ",
    "a<|endoftext|> b <|startoftext|><|endoftext|><|ENDOFTEXT|> <|endoftext|",
    "İstanbul ΟΔΟΣ Straße é Å ǅ ﬁ",
    "no break\u0085next\x1cfile em​zero\x00nul﻿",
    "日本語のテキスト、中文 한국어 العربية हिन्दी",
    "👩‍👩‍👧 “curly” — it’s 𝔘𝔫𝔦 \U000323b0",
]

# Column names that the jobs use internally.
CONFLICTING_COLUMNS = [
    *"row key size count offset data digest node group rank score slice start spans".split(),
    *"origin turn target positions position left found verdict length a.b".split(),
]


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    """Build (id, text) rows, then add a copy of the last row, a duplicate ID and a null ID."""
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (0, "another text under a taken id"),
        (None, "a text without an id"),
    ]


def make_df_with_conflicting_columns(
    spark: SparkSession, schema: str, rows: list[tuple]
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose name collisions."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return make_df(spark, schema, rows).repartition(3).withColumns(extra_columns)


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnoprstuéñ"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def sort_rows(rows) -> list[tuple]:
    """Sort rows as tuples with nulls first, matching ``rows_of``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def compute_component_ids(
    ids: list[int | None], neighbours: list[list[int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component, using flood fill."""
    min_id_by_row = {}
    for start in range(len(ids)):
        if start not in min_id_by_row:
            visited, stack = {start}, [start]
            while stack:
                unvisited = set(neighbours[stack.pop()]) - visited
                visited |= unvisited
                stack += unvisited
            non_null_ids = [ids[row] for row in visited if ids[row] is not None]
            min_id_by_row |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [min_id_by_row[row] for row in range(len(ids))]
