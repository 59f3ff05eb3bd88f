"""Empty input tables of every corpus job, and the corpus pipeline from end to end."""

from __future__ import annotations

import os
import tempfile

import pytest

import corpus_pipeline
from cinewire.llm import jobs
from tests.llm.conftest import prose

JOBS = [jobs.benchmark_leaks, jobs.document_tokens, jobs.near_duplicate_groups, jobs.training_sequences,
        jobs.repeated_passages, jobs.document_languages, jobs.vector_neighbours, jobs.document_grades,
        jobs.document_shards, jobs.page_verdicts, jobs.mixed_documents, jobs.whitened_embeddings, jobs.spelling_variants]
TABLES = ["documents", "embeddings", "pages", "benchmark", "labels"]


@pytest.fixture(scope="module")
def no_rows(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="cinewire-no-rows-")
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_empty_tables_give_no_rows(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


def test_each_stage_takes_out_what_it_should(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("length(text) > 60").first().text
    english = [r.text for r in docs.where("lang = 'en' AND length(text) BETWEEN 700 AND 1500").orderBy("doc_id").limit(6).collect()]
    # Made-up additions: an exact copy, a text that holds a benchmark item, one without letters, one in no known language.
    added = {900001: english[0], 900002: f"{english[1][:300]} {item} {english[2][-300:]}", 900003: "12 345 !!", 900004: prose(51, 200)}
    rows = spark.createDataFrame([(k, t, "en", "made up", len(t)) for k, t in added.items()], docs.schema)
    folder = tempfile.mkdtemp(prefix="cinewire-corpus-")
    docs.unionByName(rows).write.parquet(f"{folder}/documents.parquet")
    os.symlink(f"{sf0001}/benchmark.parquet", f"{folder}/benchmark.parquet")
    known, now = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, folder)
        assert now.columns == docs.columns
        now = now.checkpoint()
        known[name] = {r.doc_id for r in now.select("doc_id").collect()}
    assert not {900003, 900004} & known["language identification"] and {900001, 900002} <= known["language identification"]
    assert 900001 not in known["near-duplicate removal"] and 900002 in known["near-duplicate removal"]
    assert 900002 not in known["benchmark decontamination"]
    assert len(known["benchmark decontamination"]) > 0.6 * docs.count()
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert packed == known["benchmark decontamination"]
