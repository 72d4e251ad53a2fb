"""End-to-end tests for the corpus queries and pipeline. All texts here are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.__main__ import QUERIES, main
from tallyhouse.llm.frames import materialise
from tests.helpers import make_arrow_table, assert_matches_sql, rows_of
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    make_df_with_conflicting_columns,
    words,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
RESULT_SCHEMAS = {
    "token_counts": "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    "language_id": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,rejected:boolean",
    "suffix_dedup": (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    "jaccard_join": "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint",
    "warc_round_trip": (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
        "refers_to:bigint"
    ),
    "top_k_search": "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    "bpe_round_trip": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "source_mix": (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,"
        "first_position:double"
    ),
    "embedding_dedup": "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
}


def write_tables(directory: Path, **rows_by_table: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.mark.parametrize("name", RESULT_SCHEMAS)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, name):
    result = getattr(queries, name)(spark, write_tables(tmp_path))
    assert result.schema.simpleString() == f"struct<{RESULT_SCHEMAS[name]}>"
    assert result.collect() == []


@pytest.mark.parametrize("name", ["warc_round_trip", "top_k_search"])
def test_query_matches_reference_sql(spark, given_dir, name):
    result = getattr(queries, name)(spark, str(given_dir))
    assert_matches_sql(result, getattr(queries_sql, name.upper()), given_dir)


def test_cli_writes_mix_that_meets_source_targets(spark, given_dir, tmp_path):
    assert QUERIES.keys() == RESULT_SCHEMAS.keys()
    main(["source_mix", str(given_dir), "--output", str(tmp_path / "mix")])
    mix = pq.read_table(tmp_path / "mix").to_pandas()
    mix = mix.merge(pq.read_table(given_dir / "documents.parquet").to_pandas())
    assert list(mix["size"]) == [len(text.encode().split()) for text in mix["text"]]
    assert (mix["taken"] <= 2 * mix["size"]).all()
    source_stats = mix.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        abs(source_stats["taken"] - source_stats["target"]) <= source_stats["size"] / 2
    ).all()


def test_pipeline_handles_empty_corpus_and_skips_completed_stages(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    target = tmp_path / "target"
    assert corpus_pipeline.run(spark, input_dir, str(target)).collect() == []
    written_paths = set(target.rglob("*"))
    assert corpus_pipeline.run(spark, input_dir, str(target)).collect() == []
    assert set(target.rglob("*")) == written_paths
    with pytest.raises(ValueError, match="holds the corpus of"):
        corpus_pipeline.run(spark, "another folder", str(target))


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = words(rng, 400)
    clean = {n: " ".join(rng.choices(vocabulary, k=60)) for n in range(100)}
    toxic = {n: " nitwit ".join(rng.choices(vocabulary, k=2)) for n in range(100, 130)}
    shared_passage = generate_text(rng, 60)
    unique_text = generate_text(rng, 50_000)
    duplicates = {200: clean[1], 201: f"{clean[2]} more"}
    overlapping = {300: f"{unique_text}<{shared_passage}>", 301: shared_passage}
    edge_cases = {400: None, 401: "", None: "a text without an id"}
    rows = [
        (n, text, None, rng.choice(["a", "b", None]), len(text or ""))
        for n, text in (clean | toxic | duplicates | overlapping | edge_cases).items()
    ]
    labels = [(n, int(n in toxic)) for n in clean | toxic]
    input_dir = write_tables(tmp_path, documents=rows, labels=labels)

    docs = make_df_with_conflicting_columns(
        spark, SCHEMAS["documents"], [*rows, rows[0]]
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, input_dir))
        results.append(docs)
    assert all(result.columns == corpus_pipeline.COLUMNS for result in results[:-1])
    non_toxic, deduplicated, trimmed, mixed = (
        rows_of(r, "doc_id", "text") for r in results[:-1]
    )

    assert non_toxic == sort_rows(
        [*(clean | duplicates | overlapping | edge_cases).items(), (0, clean[0])]
    )
    assert deduplicated == sort_rows((clean | overlapping | edge_cases).items())
    assert trimmed == sort_rows(
        (clean | {300: f"{unique_text}<>"} | edge_cases).items()
    )
    assert results[2].where("n_chars <> length(text)").isEmpty()
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    assert rows_of(docs, "doc_id", "round_trips") == [
        (doc_id, True) for doc_id, _ in mixed
    ]
