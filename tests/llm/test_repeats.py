from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinewire.llm import repeats
from tests.llm.conftest import prose


def slow_report(texts: dict, length: int) -> dict:
    data = {d: (t or "").encode() for d, t in texts.items()}
    seen = Counter(t[k:k + length] for t in data.values() for k in range(len(t) - length + 1))
    out = {}
    for doc, text in data.items():
        cut = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                cut[k:k + length] = True
        kept = bytes(b for b, c in zip(text, cut) if not c)
        spans = int((np.diff(np.r_[False, cut].astype(int)) == 1).sum())
        out[doc] = (len(text), int(cut.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("crowd", [1000, 1])
@pytest.mark.parametrize("length", [60, 400])
def test_matches_brute_force(odd_docs, monkeypatch, crowd, length):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "BLOCK", 1500)  # long texts in several blocks
    expected = slow_report({r.doc_id: r.text for r in odd_docs.collect()}, length)
    report = repeats.removal_report(odd_docs, length).collect()
    assert {r[0]: tuple(r[1:5]) for r in report} == expected
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert all(r.text == texts[r.doc_id] if not r.n_removed else len(r.text) < len(texts[r.doc_id]) for r in report)


def test_texts_without_repeats(odd_docs):
    before = {r.doc_id: r for r in odd_docs.collect()}
    report = {r.doc_id: r for r in repeats.removal_report(odd_docs, 200).collect()}
    after = repeats.without_repeats(odd_docs, 200)
    assert after.columns == odd_docs.columns
    got = {r.doc_id: r for r in after.collect()}
    assert set(got) == {d for d, r in report.items() if not r.n_removed or r.n_removed < r.n_bytes}
    for doc, row in got.items():
        if report[doc].n_removed:
            assert len(row.text) == row.n_chars < len(before[doc].text)
        else:
            assert row == before[doc]


def test_rows_that_share_an_id_or_have_none_keep_their_own_text(spark):
    passage, clean, other = prose(31, 60), prose(32, 200), prose(33, 200)
    rows = [(3, clean), (3, f"{prose(34, 20)} {passage}"), (None, f"{passage} {prose(35, 20)}"), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.text for r in repeats.without_repeats(docs, 200).collect()}
    assert len(got) == 4 and {clean, other} <= got
    cut = got - {clean, other}
    assert all(passage[:200] not in text and 20 <= len(text.split()) <= 22 for text in cut)
    report = repeats.removal_report(docs, 200).collect()
    assert sorted(r.n_spans for r in report) == [0, 0, 1, 1] and {r.text for r in report} == got


def test_a_widely_quoted_passage_does_not_meet_in_one_task(spark, monkeypatch):
    """A third of all made-up texts quote one passage; no name is left to search with a row for each."""
    monkeypatch.setattr(repeats, "CROWD", 50)
    passage = prose(40, 80)
    texts = {k: f"{prose(1000 + k, 40)} {passage} {prose(5000 + k, 40)}" if k % 3 == 0 else prose(9000 + k, 60)
             for k in range(900)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(4, "doc_id")
    key = F.when(F.col("known").bitwiseAND(F.lit(repeats.ASIDE)) > 0, F.col("content")).otherwise(F.col("name"))
    assert repeats._ranges(docs, 200).groupBy(key).count().agg(F.max("count")).first()[0] <= 4
    starts = pa.RecordBatch.from_arrays(
        [pa.array([7] * 300 + [8]), pa.array(range(301)), pa.array([0] * 301), pa.nulls(301, pa.binary())],
        repeats.PREFIX_FIELDS[:4])
    settled = [row for batch in repeats._single_starts_settled(iter([starts])) for row in batch.to_pylist()]
    assert len({row["name"] for row in settled}) == 301 and [row["known"] for row in settled] == [True] * 300 + [False]
    got = {r[0]: tuple(r[1:5]) for r in repeats.removal_report(docs, 200).collect()}
    assert got == slow_report(texts, 200)
    assert all((got[k][1] >= len(passage)) == (k % 3 == 0) for k in texts)


def test_empty_table(odd_docs):
    assert repeats.removal_report(odd_docs.limit(0)).count() == 0
