from __future__ import annotations

import random

import numpy as np
import xxhash

from cinewire.llm import repeats, simhash
from cinewire.llm.components import connected_components
from tests.llm.conftest import prose


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [words[k:k + 3] for k in range(len(words) - 2)] or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_groups_match_brute_force(odd_docs):
    rows = odd_docs.collect()
    prints = {r.doc_id: slow_fingerprint(r.text) for r in rows}
    expected = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert got == {d: (prints[d], expected[d]) for d in prints}
    kept = simhash.one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_every_close_pair_is_connected_in_small_and_crowded_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 40)
    rng = random.Random(5)
    prints = set()
    for centre in [rng.getrandbits(64) for _ in range(30)] + [7]:
        for _ in range(250 if centre == 7 else 6):
            prints.add(centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}))
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 3 for a, b in links)
    parent = {p: p for p in signed}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in links:
        parent[top(a)] = top(b)
    assert all(top(a) == top(b) for k, a in enumerate(signed) for b in signed[k + 1:]
               if ((a ^ b) % (1 << 64)).bit_count() <= 3)


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(5, 5), (200, 201), (201, 200)]
    links += [(None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {k: 0 for k in range(1, 61)} | {k: 100 for k in range(101, 140)} | {201: 200}


def test_empty_table(odd_docs):
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_repeated_rows_and_rows_without_id_stay_once(spark):
    one, two, three, four = (prose(seed, 120) for seed in (21, 22, 23, 24))
    rows = [(1, one), (1, one), (2, one), (None, one), (3, two), (3, three), (None, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.one_per_group(docs)
    expected = sorted([(one, 1), (two, 3), (three, 3), (four, None)])
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == expected
    assert sorted((r.text, r.doc_id) for r in repeats.without_repeats(kept, 200).collect()) == expected
