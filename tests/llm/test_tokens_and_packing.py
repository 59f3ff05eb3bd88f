from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest
import sentencepiece

from cinewire.llm import packing, tokens


@pytest.fixture(scope="module")
def counter():
    return tokens.PieceCounter(tokens.model_path("piece_bpe_32k.model"))


def test_counts_equal_the_library(odd_docs, counter):
    library = sentencepiece.SentencePieceProcessor(model_file=tokens.model_path("piece_bpe_32k.model"))
    rng = random.Random(1)
    parts = ["a", "th", "e", " ", "   ", "\n", "\t", "▁", "é", "日本", "😀", "<s>", "<0x0A>", "The ", "12", "\r\n", "x" * 30]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    assert counter.count(pa.array(texts)).tolist() == [len(x) for x in library.encode(texts)]
    rows = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    got = {r.doc_id: tuple(r[1:]) for r in tokens.token_counts(odd_docs, counter, 1000).collect()}
    expected = {d: (len(t.encode()), len(library.encode(t))) for d, t in rows.items()}
    assert got == {d: (size, n, n > 1000) for d, (size, n) in expected.items()}


def test_every_token_has_one_place(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 50)
    rng = random.Random(2)
    sizes = {k: rng.choice([0, 1, 30, 500, 512, 4096, 9000, rng.randint(1, 3000)]) for k in range(400)}
    rows = packing.packed_sequences(spark.createDataFrame(
        [*sizes.items(), (999, None)], "doc_id long, n_tokens long")).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.first_token, r.n_tokens))
        if r.n_tokens:
            bins[r.pack_group, r.bin].append((r.bin_offset, r.n_tokens, r.bin_length))
        else:
            assert r.bin is None
    for doc, size in (sizes | {999: 0}).items():
        at = 0
        for first, n in sorted(pieces[doc]):
            assert first == at
            at += n
        assert at == size
    for places in bins.values():
        at = 0
        for offset, n, _ in sorted(places):
            assert offset == at
            at += n
        lengths = {length for _, _, length in places}
        assert lengths == {min(x for x in packing.LENGTHS if x >= at)}
    assert sum(sizes.values()) / sum(places[0][2] for places in bins.values()) > 0.9


def test_packing_equals_a_search_of_all_bins():
    rng = random.Random(4)
    for _ in range(60):
        lengths = sorted(rng.sample(range(50, 400), 3))
        sizes = [rng.randint(1, lengths[-1]) for _ in range(rng.randint(0, 80))]
        open_bins: list[list[int]] = []  # [room, tokens]
        for size in sorted(sizes, reverse=True):
            fitting = [b for b in open_bins if b[0] >= size]
            if not fitting:
                fitting = [[packing.opening_length(size, lengths, 32), 0]]
                open_bins += fitting
            best = min(fitting, key=lambda b: b[0])
            best[0], best[1] = best[0] - size, best[1] + size
        bins, _, final = packing.pack(sizes, lengths)
        # Among bins of equal room either may be taken, which changes neither rooms nor how many bins there are.
        assert len(final) == len(open_bins)
        held = [sum(s for s, b in zip(sizes, bins) if b == k) for k in range(len(final))]
        assert all(length == min(x for x in lengths if x >= n) for length, n in zip(final, held))
        assert sum(held) == sum(b[1] for b in open_bins) == sum(sizes)


def test_best_fit_and_no_documents(spark):
    bins, offsets, lengths = packing.pack([600, 424, 1000, 24], [512, 1024])
    assert bins[0] == bins[1] and bins[2] == bins[3] and lengths.tolist() == [1024, 1024]
    assert packing.packed_sequences(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0
