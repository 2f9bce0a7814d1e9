"""Tests for the corpus queries and pipeline on generated and empty tables."""

from __future__ import annotations

import re
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.helpers import collect_rows, get_query_plan
from tests.llm.corpus import edge_case_documents, table, with_conflicting_columns
from tillbook import Warehouse
from tillbook.llm import execution, queries
from tillbook.llm.packing import assemble_sequences
from tillbook.llm.workers import ship_package
from tillbook.operators.keys import union_all
from tillbook.runtime.scratch import materialize
from tillbook.sources.tables import table_path

TABLES = ("documents", "embeddings", "labels")
QUERIES = (
    queries.exact_copies,
    queries.nearest_vectors,
    queries.source_mix,
    queries.repeated_passages,
    queries.packed_sequences,
    queries.near_copies,
    queries.deduplicated_lines,
    queries.document_licenses,
    queries.document_languages,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def empty_folder(folder, tmp_path_factory) -> str:
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        pq.write_table(
            pq.read_schema(table_path(folder, name)).empty_table(),
            table_path(empty_dir, name),
        )
    return empty_dir


@pytest.fixture
def ask(spark, folder):
    """Yield a query runner that returns a function for running DuckDB SQL on the corpus tables and query `result`."""
    with duckdb.connect() as conn:

        def run_query(query, tables_dir: str = folder):
            for name in TABLES:
                conn.execute(
                    f"create view {name} as select * from '{table_path(tables_dir, name)}'"
                )
            conn.register("result", query(spark, tables_dir).toArrow())
            return lambda statement: conn.sql(statement).fetchall()

        yield run_query


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact copies", "nearest vectors", "repeated passages"],
)
def test_query_matches_reference_sql(ask, query, definition):
    sql = ask(query)
    assert_same_rows(sql("from result"), sql(definition))
    assert sql("describe result") == sql(f"describe {definition}")


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.mix_sources]
)
def test_exact_dedup_and_mixing_run_no_python_on_executors(
    spark, data_dir, monkeypatch, stage
):
    plans, input_dir = [], str(data_dir / "sf0.001")
    monkeypatch.setattr(
        execution,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    execution.store(
        stage(
            spark, queries.read_corpus_table(spark, input_dir, "documents"), input_dir
        )
    )
    assert len(plans) > 2 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_language_id_is_accurate_on_held_out_documents(ask):
    sql = ask(queries.document_languages)
    results = sql(
        "select doc_id, held_out, lang_pred = lang from result natural join documents"
    )
    assert all(
        is_held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, is_held_out, _ in results
    )
    correct_flags = [
        is_correct for _, is_held_out, is_correct in results if is_held_out
    ]
    assert sum(correct_flags) >= 0.99 * len(correct_flags)


def test_detected_licenses_match_license_notices(ask):
    sql = ask(queries.document_licenses)
    notices = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "GPL-3.0": "General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "All-Rights-Reserved": "All rights reserved",
    }
    for name, notice in notices.items():
        expected = sql(
            f"select doc_id from documents where contains(text, '{notice}') order by 1"
        )
        assert (
            expected
            and sql(f"select doc_id from result where license = '{name}' order by 1")
            == expected
        )


def test_source_mix_meets_targets_and_reduces_toxicity(ask, data_dir):
    sql = ask(queries.source_mix, str(data_dir / "sf0.1"))
    for domain, weight in queries.MIXTURE.domains.items():
        ((share,),) = sql(
            f"select sum(tokens * rate * p_{domain}) / sum(tokens) from result"
        )
        assert share == pytest.approx(queries.MIXTURE.budget * weight, abs=0.002)
    ((toxicity_before, toxicity_after),) = sql(
        "select weighted_avg(toxic, tokens), weighted_avg(toxic, tokens * copies) from result natural join labels"
    )
    assert toxicity_after < 0.6 * toxicity_before


def test_each_stage_processes_previous_stage_output(spark, folder):
    source_df = queries.read_corpus_table(spark, folder, "documents")
    edge_cases_df = table(spark, "doc_id bigint, text string", edge_case_documents())
    duplicates_df = source_df.where("doc_id < 9")
    uppercase_df = duplicates_df.withColumns(
        {"doc_id": F.col("doc_id") + 5000, "text": F.upper("text")}
    )
    docs = with_conflicting_columns(
        union_all([source_df, duplicates_df, uppercase_df, edge_cases_df])
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    *filtered_dfs, packed_df = results

    for before, after in zip(filtered_dfs, filtered_dfs[1:]):
        assert (
            after.dtypes == docs.dtypes
            and after.exceptAll(before).isEmpty()
            and 0 < after.count() < before.count()
        )
    assert filtered_dfs[1].count() >= 0.99 * source_df.count()
    assert filtered_dfs[2].count() == filtered_dfs[2].select("text").distinct().count()
    assert_same_rows(
        packed_df.where("piece = 0").select("doc_id").collect(),
        filtered_dfs[-1].select("doc_id").collect(),
    )


def test_pipeline_writes_densely_packed_sequences(spark, folder, tmp_path):
    corpus_pipeline.main([folder, str(tmp_path / "packed")])
    lengths = collect_rows(
        assemble_sequences(spark.read.parquet(str(tmp_path / "packed"))),
        "length(ids) div 4",
    )
    assert max(lengths) <= queries.SEQUENCE_TOKENS and sum(
        lengths
    ) >= 0.99 * queries.SEQUENCE_TOKENS * len(lengths)


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    folder = str(tmp_path / "corpus")
    checkpoint_dir = str(tmp_path / "stages")
    for name in ("documents", "labels"):
        source_df = queries.read_corpus_table(spark, str(data_dir / "sf0.001"), name)
        with_conflicting_columns(source_df).write.parquet(table_path(folder, name))
    expected_df = corpus_pipeline.run(spark, folder)
    original_stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in corpus_pipeline.STAGES]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_resumably(spark, folder, checkpoint_dir)
    assert list(Warehouse(spark, checkpoint_dir).snapshot().tables) == [
        "language_id",
        "exact_dedup",
    ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
    )
    corpus_pipeline.main([folder, str(tmp_path / "packed"), "--stages", checkpoint_dir])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "packed")).collect(), expected_df.collect()
    )
    with pytest.raises(ValueError, match="other work"):
        corpus_pipeline.run_resumably(spark, str(data_dir / "sf0.001"), checkpoint_dir)


def test_package_is_shipped_via_shared_checkpoint_dir(spark):
    ship_package(spark)
    assert (
        len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("tillbook-*.zip")))
        == 1
    )
