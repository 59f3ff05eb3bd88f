from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from cinewire.llm import hosts, neighbours
from cinewire.llm.curve_shards import curve_index, curve_shards


def test_curve_visits_every_cell_by_single_steps(spark):
    for bits, n in ((1, 2), (3, 2), (2, 3), (3, 3)):
        cells = list(product(range(1 << bits), repeat=n))
        names = [f"c{k}" for k in range(n)]
        df = spark.createDataFrame(cells, ", ".join(f"{c} int" for c in names))
        rows = sorted(df.select(curve_index([F.col(c) for c in names], bits).alias("at"), *names).collect())
        assert [r["at"] for r in rows] == list(range(len(cells)))
        assert all(sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_complete(odd_docs):
    rows = curve_shards(odd_docs, ["lang", "source", "n_chars"], shards=4).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        d: (len((t or "").encode()) + 16, None if t is None else zlib.crc32(t.encode())) for d, t in texts.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == [0, 1, 2, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert curve_shards(odd_docs.limit(0), ["lang"]).count() == 0


def test_shards_follow_the_curve_and_keep_long_names_apart(spark):
    # Made-up documents: sources that differ only at the end, and four lengths.
    rows = [(k, f"text {k}", f"crawl-of-the-web-{k % 4}", k // 4 % 4) for k in range(320)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    got = sorted(curve_shards(docs, ["source", "n_chars"], 16, bits=2).collect(), key=lambda r: (r.shard, r.slot))
    cells = {r[0]: (int(r[2][-1]), r[3]) for r in rows}
    visited = list(dict.fromkeys(cells[r.doc_id] for r in got))
    # Every cell fills one shard, and neighbouring shards are neighbouring cells.
    assert [len({cells[r.doc_id] for r in got if r.shard == s}) for s in range(16)] == [1] * 16
    assert len(visited) == 16 and all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in zip(visited, visited[1:]))


def test_equal_texts_stand_side_by_side(spark):
    # Made-up documents: every text occurs in several languages and sources.
    rows = [(k, None if k % 20 == 19 else f"text {k % 20}", "xyz"[k % 3], f"s{k % 7}", k) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    placed = sorted((r.shard, r.slot, r.text_crc32) for r in curve_shards(docs, ["lang", "source", "n_chars"], 8).collect())
    texts = [crc for _, _, crc in placed]
    assert sum(a != b for a, b in zip(texts, texts[1:])) == 19
    assert len({(shard, slot) for shard, slot, _ in placed}) == 400


def test_registered_domains_below_two_label_suffixes(spark):
    names = [f"{d}.co.uk" for d in ("bad", "good")]
    rows = [(f"{h}.{d}", d.startswith("good")) for d in names for h in "ab" for _ in range(40)] + [("new." + d, None) for d in names]
    pages = spark.createDataFrame([(k, h, g) for k, (h, g) in enumerate(rows)], "page_id long, host string, good boolean")
    got = {r.host: r.share for r in hosts.host_reputation(pages, pages.select("page_id", "good")).collect()}
    assert got["new.bad.co.uk"] < 0.2 < 0.8 < got["new.good.co.uk"]


def test_urls_are_split_and_judged_by_the_longest_rule(spark):
    urls = ["HTTP://A.Example.COM/en/x?q=1", "https://example.com#top", "https://www.example.com/en/", None, "no url",
            "http://b.net/fr/1", "http://notexample.com/en/", "http://x.org?u=http://y.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [hosts.Rule("com", "/", "allow"), hosts.Rule("example.com", "/en/", "block"),
             hosts.Rule("www.example.com", "/en/", "allow"), hosts.Rule("net", "/fr/", "block")]
    known = spark.createDataFrame([], "page_id long, good boolean")
    got = [tuple(r)[1:5] for r in hosts.judged_urls(pages, known, rules).orderBy("page_id").collect()]
    assert got == [
        ("a.example.com", "/en/x", "example.com/en/", "block"), ("example.com", "", None, "allow"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("b.net", "/fr/1", "net/fr/", "block"), ("notexample.com", "/en/", "com/", "allow"), ("x.org", "", None, "allow")]


def test_reputation_leans_on_the_domain_where_little_is_known(spark):
    # Pages of bad.org are rarely good, those of fine.org nearly always; one host of each is new.
    rows = [(f"{h}.{d}.org", k % 20 < good) for d, good in (("bad", 1), ("fine", 19)) for h in "abc" for k in range(60)]
    rows += [("new.bad.org", None), ("new.fine.org", None), ("one.fine.org", False)]
    pages = spark.createDataFrame([(k, f"http://{h}/", g) for k, (h, g) in enumerate(rows)],
                                  "page_id long, url string, good boolean")
    got = {r.host: r for r in hosts.judged_urls(pages, pages.select("page_id", "good")).collect()}
    assert got["a.bad.org"].verdict == "block" and got["a.fine.org"].verdict == "allow"
    assert got["new.bad.org"].share < 0.3 < 0.7 < got["new.fine.org"].share
    assert got["one.fine.org"].share < got["new.fine.org"].share


def test_reputation_equals_the_posterior_worked_out_by_hand(spark, monkeypatch):
    """With a prior as heavy as ten pages on every level, shares follow from the counts alone."""
    monkeypatch.setattr(hosts, "prior_weight", lambda groups, mean: 10.0)
    counts = {"a.x.org": (30, 3), "b.x.org": (2, 2), "c.y.org": (8, 8), "d.z.net": (0, 0)}  # made-up known and good pages
    outcomes = [(h, k < good) for h, (known, good) in counts.items() for k in range(known)] + [("d.z.net", None)]
    pages = spark.createDataFrame([(k, *row) for k, row in enumerate(outcomes)], "page_id long, host string, good boolean")

    def level(host: str, labels: int) -> float:
        """Posterior share of all hosts that end like ``host``, drawn towards the level above."""
        same = [c for h, c in counts.items() if labels == 0 or h.split(".")[-labels:] == host.split(".")[-labels:]]
        known, good = map(sum, zip(*same))
        return good / known if labels == 0 else (good + 10 * level(host, labels - 1)) / (known + 10)

    got = {r.host: r for r in hosts.host_reputation(pages, pages.select("page_id", "good")).collect()}
    assert set(got) == set(counts)
    for host, (known, _) in counts.items():
        share = level(host, 3)
        assert got[host].known == known and abs(got[host].share - share) < 1e-12
        assert abs(got[host].deviation - (share * (1 - share) / (known + 11)) ** 0.5) < 1e-12


def exact(ids, vectors, query, k):
    scores = {i: float(np.dot(vectors[i], vectors[query])) for i in ids if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def test_neighbours_are_found_in_several_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 500)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    data = centres[rng.integers(0, 40, 3000)] + 0.4 * rng.standard_normal((3000, 16))
    data[100:400] = data[100]  # a vector that many rows share
    vectors = dict(enumerate(data.tolist()))
    rows = [*vectors.items(), (5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15),
            (5004, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(df, df.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 50))
    hits = 0
    for query, found in got.items():
        assert [f[0] for f in found] == list(range(1, 11))
        assert all(abs(s - np.dot(vectors[i], vectors[query])) < 1e-9 for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(exact(vectors, vectors, query, 10)))
    assert hits / (10 * len(got)) >= 0.9
    assert [i for _, i, _ in got[200]] == exact(vectors, vectors, 200, 10)


def test_fewer_candidates_than_asked_for_and_none(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [1.0, 0.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest(df, df, 20).orderBy("query_id", "rank").collect()
    assert [tuple(r)[:3] for r in got] == [(1, 1, 3), (1, 2, 2), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


def test_rows_without_an_id_are_no_neighbours(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (None, [1.0, 0.5]), (2, [0.5, 0.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest(rows, rows).select("query_id", "vec_id", "score")
    assert sorted(map(tuple, got.collect())) == [(1, 2, 0.5), (2, 1, 0.5)]
