from __future__ import annotations

import math
import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from cinewire.llm import jobs, language, quality
from cinewire.llm.corpus import table


def test_language_of_held_out_documents(spark, sf001):
    truth = table(spark, sf001, "documents").select("doc_id", "lang")
    got = jobs.document_languages(spark, sf001).where("held_out").join(truth, "doc_id").where("lang is not null")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 200 and right > 0.97


def test_languages_equal_a_search_of_all_centroids(spark, sf001):
    model = language.train(table(spark, sf001, "documents"))
    docs = table(spark, sf001, "documents").where("length(text) > 0").orderBy("doc_id").limit(60)
    for row in language.identify(docs, model).collect():
        counts = language.trigram_counts([np.frombuffer(row.text.lower().encode(), np.uint8)])[0]
        cosines = []
        for centre in model.centres.astype(float):
            weighted = np.where(counts > 0, language.unit_vectors(counts[None], model.idf)[0], 0.0)
            cosines.append(float(weighted @ centre) / float(np.linalg.norm(weighted)))
        assert abs(row.score - max(cosines)) < 1e-4
        assert row.lang_pred in {lang for lang, c in zip(model.languages, cosines) if c > max(cosines) - 1e-4}


def test_odd_texts_have_a_language_or_none(spark, sf001, odd_docs):
    model = language.train(table(spark, sf001, "documents"))
    rows = {r.doc_id: r for r in language.identify(odd_docs, model).collect()}
    assert len(rows) == odd_docs.count()
    for row in rows.values():
        lettered = any(c.isalpha() for c in row.text or "")
        assert (row.lang_pred != "und") == lettered and 0 <= row.score <= 1
        assert lettered or row.rejected
    kept = language.in_known_languages(odd_docs, model)
    assert kept.schema == odd_docs.schema
    assert {r.doc_id: r.score for r in kept.collect()} == {k: "x" for k, r in rows.items() if not r.rejected}
    unknown = language.train(odd_docs.limit(0))
    assert {r.lang_pred for r in language.identify(odd_docs, unknown).collect()} == {"und"}


def test_a_language_left_out_of_training_is_rejected(spark, sf001):
    docs = table(spark, sf001, "documents").where("lang is not null")
    for unknown in ("de", "fr"):
        model = language.train(docs.where(F.col("lang") != unknown))
        got = language.identify(docs, model).groupBy(F.col("lang") == unknown)
        rejected = dict(got.agg(F.avg(F.col("rejected").cast("double"))).collect())
        assert rejected[True] > 0.95 and rejected[False] < 0.005
    # Made up for the test: short clean texts of learned languages.
    short = spark.createDataFrame([("The of and.",), ("Thing and.",), ("Ción de la.",)], "text string")
    assert language.in_known_languages(short, model).count() == 3


def test_grades_of_documents_not_trained_on(spark, sf001):
    data = os.path.join(os.path.dirname(sf001), "sf0.1")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    rated = table(spark, data, "documents").join(table(spark, data, "labels"), "doc_id").withColumn("grade", grade)
    model = quality.train(rated.where("doc_id % 4 > 0"))
    assert all(a < b for a, b in zip(model.thresholds, model.thresholds[1:]))
    got = quality.graded(rated.where("doc_id % 4 = 0"), model).join(rated.select("doc_id", "grade"), "doc_id")
    means = dict(got.groupBy("grade").agg(F.avg("expected_grade")).collect())
    kept = dict(got.groupBy("grade").agg(F.avg(F.col("selected").cast("double"))).collect())
    assert means[0] < means[2] - 0.5 and means[1] < means[2] - 0.3
    assert kept[2] > 0.98 and kept[0] < 0.6
    abusive = F.lower("text").rlike(r"\b(clown|idiot|moron|stupid|trash|disgusting|worthless|pathetic|scum|loser)\b")
    by_words = got.join(rated.select("doc_id", abusive.alias("abusive")), "doc_id").groupBy("abusive", "grade").agg(
        F.count("*").alias("n"), F.avg(F.col("likely").cast("double")).alias("likely"),
        F.avg(F.col("selected").cast("double")).alias("selected")).collect()
    rates = {(r.abusive, r.grade): r for r in by_words}
    # The model alone passes many texts with single abusive words; the marking words catch them all.
    assert rates[True, 0].n > 50 and 0.2 < rates[True, 0].likely < 1 and rates[True, 0].selected == 0
    for grade, least in ((2, 0.995), (1, 0.95)):
        assert rates[False, grade].likely >= rates[False, grade].selected > least


def test_grades_without_ratings(spark, odd_docs):
    model = quality.train(odd_docs.limit(0).withColumn("grade", F.lit(1)))
    got = quality.graded(odd_docs, model).collect()
    assert {(round(r.expected_grade, 9), r.marked, r.selected) for r in got} == {(1.0, False, True)}
    assert quality.graded(odd_docs.limit(0), model).collect() == []
    twice = quality.graded(odd_docs.union(odd_docs).withColumn("selected", F.lit("x")), model)
    assert sorted(twice.collect()) == sorted(got + got)


def test_grades_follow_a_brute_force_model(spark):
    """Made-up rated texts: one word per grade, plus words that say nothing."""
    rng = np.random.default_rng(5)
    grades = rng.integers(0, 3, 600)
    texts = [" ".join(["awful", "plain", "fine"][g] if k == 3 else f"w{rng.integers(30)}" for k in range(8)) for g in grades]
    found = [quality.features(t) for t in texts]
    model = quality.fit(found, grades, 3)
    tails = model.tails(found)
    for text, tail in zip(texts[:50], tails):
        score = sum(model.weights[zlib.crc32(w.encode()) % quality.BUCKETS] for w in set(text.split()))
        score /= len(set(text.split())) ** quality.DAMPING
        assert np.allclose(tail, [1 / (1 + math.exp(t - score)) for t in model.thresholds])
    assert (np.round(tails.sum(1)) == grades).mean() > 0.99
    assert (model.marked(found) == (grades == 0)).all()
    usual = quality.usual_tails(model, found, grades, 0.1)
    assert all(0.88 < (tails[grades > k, k] >= usual[k]).mean() < 1 for k in (0, 1))
