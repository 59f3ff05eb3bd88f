"""A corpus from raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the
folder of the input tables.  Its result is written and read again before the
next stage starts, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinewire.llm import jobs, language, leaks, packing, repeats, simhash, tokens
from cinewire.llm.corpus import table
from cinewire.session import run_path

# Passages of some fifty words or more count as repeated.
PASSAGE_BYTES = 200


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that read like one of the corpus's labelled languages."""
    return language.in_known_languages(docs, language.train(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur in more than one place."""
    return repeats.without_repeats(docs, PASSAGE_BYTES)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return leaks.without_leaks(docs, table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    counter = tokens.PieceCounter(tokens.model_path(jobs.TOKENIZER))
    return packing.packed_sequences(tokens.token_counts(docs, counter))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", near_duplicates),
    ("repeated-passage removal", repeated_passages),
    ("benchmark decontamination", benchmark_leaks),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed sequences."""
    out = table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = run_path(spark, f"corpus-stage-{k}")
        stage(spark, out, data_dir).write.parquet(path)
        out = spark.read.parquet(path)
    return out
