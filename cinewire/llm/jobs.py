"""Corpus jobs: each applies one operator to its whole table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.llm import (
    curve_shards, hosts, language, leaks, mixing, neighbours, packing, quality, repeats, simhash, spelling, tokens,
    whitening)
from cinewire.llm.corpus import table

TOKENIZER = "piece_bpe_32k.model"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the words covered."""
    return leaks.benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document."""
    return tokens.token_counts(table(spark, data_dir, "documents"), tokens.PieceCounter(tokens.model_path(TOKENIZER)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return (simhash.near_duplicates(table(spark, data_dir, "documents"))
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in packed training sequences."""
    return packing.packed_sequences(document_tokens(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    return repeats.removal_report(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document: toxic (0), poor (1) or good (2).

    Documents that may well be toxic aren't selected.
    """
    docs = table(spark, data_dir, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = docs.select("doc_id", "text").join(table(spark, data_dir, "labels").select("doc_id", grade.alias("grade")), "doc_id")
    return quality.graded(docs, quality.train(rated))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, along language, source and length."""
    return curve_shards.curve_shards(table(spark, data_dir, "documents"), ["lang", "source", "n_chars"])


URL_RULES = [
    hosts.Rule("com", "/", "allow"),
    hosts.Rule("example.com", "/en/", "block"),
    hosts.Rule("www.example.com", "/en/", "allow"),
    hosts.Rule("net", "/es/", "block"),
    hosts.Rule("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rules and by its host's reputation.

    Labels rate a page by its id: good pages are of quality and not toxic.
    """
    labels = table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return hosts.judged_urls(table(spark, data_dir, "pages"), labels, URL_RULES)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document.

    Documents rated good are drawn twice as often, toxic ones a quarter as often.
    """
    weight = F.when(F.col("toxic") == 1, 0.25).when(F.col("quality") == 1, 2.0).otherwise(1.0)
    rated = table(spark, data_dir, "labels").select("doc_id", weight.alias("weight"))
    return mixing.mixed(table(spark, data_dir, "documents"), rated)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened coordinates of every embedding."""
    return (whitening.whitened(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
            .withColumn("deviation", F.col("deviation").cast("long")))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The more frequent word that each word of all documents may be a spelling of."""
    return spelling.spelling_forms(spelling.letter_runs(table(spark, data_dir, "documents")))
