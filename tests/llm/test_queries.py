"""End-to-end tests for the queries (against reference SQL and on empty tables) and the corpus pipeline."""

import hashlib
import os
import subprocess
import sys
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit

import corpus_pipeline
from cartlake.llm import cli, queries, sql
from cartlake.llm.near_duplicates import SimilarityConfig
from cartlake.llm.steps import append_to_working_table
from cartlake.session import run_concurrently
from tests.llm import brute_force
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, table
from tests.support import assert_matches_sql, make_df, list_queries_with_sql, values


@pytest.mark.parametrize("name", list_queries_with_sql(queries, sql))
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir),
        sample_dir,
        getattr(sql, name.upper()),
    )


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    entry_points = [
        corpus_pipeline.run,
        queries.token_store_round_trip,
        queries.nearest_vectors,
        queries.document_licences,
        queries.document_languages,
        queries.warc_round_trip,
    ]

    def collect_rows(query):
        return query(spark.newSession(), str(tmp_path)).collect()

    assert run_concurrently(
        spark, *(partial(collect_rows, query) for query in entry_points)
    ) == [[]] * len(entry_points)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    edge_case_docs = make_df(
        spark, "doc_id BIGINT, text STRING", enumerate(EDGE_CASE_TEXTS, start=10**12)
    )
    docs = docs.union(docs.limit(20)).unionByName(
        edge_case_docs, allowMissingColumns=True
    )
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = append_to_working_table(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_docs.dtypes
        stage_outputs.append(values(docs, "doc_id", "text"))
    high_quality, deduplicated, trimmed, decontaminated = stage_outputs

    for quality in (0, 1):
        labelled_ids = {
            row["doc_id"]
            for row in table(sample_dir, "labels")
            if row["quality"] == quality
        }
        assert len(labelled_ids & dict(high_quality).keys()) / len(
            labelled_ids
        ) == pytest.approx(quality, abs=0.05)
    assert [doc_id for doc_id, _ in deduplicated] == sorted(
        set(brute_force.duplicate_classes(dict(high_quality)).values())
    )
    assert [
        (doc_id, brute_force.words(text)) for doc_id, text in trimmed
    ] == brute_force.remove_repeated_spans(deduplicated, 13)
    items = {row["item_id"]: row["text"] for row in table(sample_dir, "benchmark")}
    contaminated_ids = {
        doc_id for doc_id, *_ in brute_force.leaks(dict(trimmed), items)
    }
    assert contaminated_ids and decontaminated == [
        row for row in trimmed if row[0] not in contaminated_ids
    ]
    assert docs.filter("n_chars != length(text)").isEmpty()

    digests = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in decontaminated
    ]
    assert (
        values(
            corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir),
            "doc_id",
            "decoded_sha256",
        )
        == digests
    )


def test_cli_exposes_all_queries_and_writes_output(spark, sample_dir, tmp_path):
    cli.main(arguments=["benchmark_leaks", sample_dir, str(tmp_path / "leaks")])
    assert len(cli.QUERIES) == 10 and pq.read_table(tmp_path / "leaks").num_rows > 0


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = """
import pickle, sys, pyarrow
sys.modules["cartlake"] = None
print(len(pickle.load(sys.stdin.buffer).bags_of(pyarrow.array(["a b c d e f"]))[0]))"""
    pickled_task = cloudpickle.dumps(SimilarityConfig())
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        capture_output=True,
        cwd=tmp_path,
        timeout=60,
    )
    assert result.stdout.decode() == f"2{os.linesep}", result.stderr
