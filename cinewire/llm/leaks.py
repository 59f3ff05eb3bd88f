"""Benchmark passages in a corpus, found by greedy string tiling.

Runs of five words that a document shares with a benchmark item are seeds.
From where one begins, the common run goes on as far as the words agree, so
repetitive texts give a run per place, not one per pair of equal seeds.  For each
document and item with a common seed, the longest run that no earlier tile touches
becomes a tile, again and again, until no run of five words is left.  An item counts as leaked if tiles cover enough of it, so
its sentences may stand in any order and with other text between them.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinewire.llm.rolling import BASE, mix

WORD = re.compile(r"\w+")
# Benchmark text held by the driver and each task at once.
BLOCK_BYTES = 16 << 20
NO_WORD = -1  # before an item's first word


class _Vocabulary(dict):
    """Word numbers from 1; 0 for words that no item has."""

    def __missing__(self, word: str) -> int:
        return 0


def run_hashes(words: np.ndarray, run: int) -> np.ndarray:
    """Karp-Rabin hashes of every ``run`` neighbouring word numbers."""
    n = max(0, len(words) - run + 1)
    out = np.zeros(n, np.uint64)
    for k in range(run):
        out = out * np.uint64(BASE) + words[k:k + n]
    return mix(out)


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many words from their start ``a`` and ``b`` have in common."""
    most, step, at = min(len(a), len(b)), 32, 0
    while at < most:
        differ = a[at:min(at + step, most)] != b[at:min(at + step, most)]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = at + step, step * 4
    return most


def tile(item: np.ndarray, doc: np.ndarray, runs: list[tuple[int, int, int]], run: int) -> int:
    """How many words of ``item`` greedy tiles of ``run`` words or more cover.

    ``runs`` holds the longest common runs: negative length, start in the item
    and in the document.
    """
    heapq.heapify(runs)
    in_item, in_doc = np.zeros(len(item), bool), np.zeros(len(doc), bool)
    left = len(item)
    while runs and left >= run:
        n, i, j = heapq.heappop(runs)
        if in_item[i:i - n].all():
            continue  # nothing is left of the run
        taken = in_item[i:i - n] | in_doc[j:j - n]
        if not taken.any():
            in_item[i:i - n] = in_doc[j:j - n] = True
            left += n
            continue
        free = np.flatnonzero(np.diff(np.r_[True, taken, True].astype(np.int8)))
        for a, b in zip(free[::2], free[1::2]):  # what earlier tiles leave of the run
            if b - a >= run:
                heapq.heappush(runs, (int(a - b), i + int(a), j + int(a)))
    return len(item) - left


class Benchmark:
    """Benchmark items prepared for comparison with many documents."""

    def __init__(self, items: list[tuple[int, str]], run: int = 5, coverage: float = 0.8):
        self.run, self.coverage = run, coverage
        self.vocabulary = _Vocabulary()
        self.ids, self.items = [], []
        places = defaultdict(lambda: defaultdict(list))  # of a seed, by the word before it
        for item_id, text in items:
            words = WORD.findall(text.lower())
            if len(words) < run:
                continue
            numbers = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.uint64)
            for at, seed in enumerate(run_hashes(numbers, run).tolist()):
                places[seed][int(numbers[at - 1]) if at else NO_WORD].append((len(self.items), at))
            self.ids.append(item_id)
            self.items.append(numbers)
        self.places = {seed: dict(by_word) for seed, by_word in places.items()}
        self.seeds = np.array(sorted(places), np.uint64)

    def leaks(self, text: str | None) -> list[tuple[int, int, int]]:
        """Items that ``text`` contains: id, covered words, words."""
        if not text or not self.items:
            return []
        doc = np.fromiter(map(self.vocabulary.__getitem__, WORD.findall(text.lower())), np.uint64)
        hashes = run_hashes(doc, self.run)
        at = np.minimum(np.searchsorted(self.seeds, hashes), len(self.seeds) - 1)
        runs = defaultdict(list)
        for j in np.flatnonzero(self.seeds[at] == hashes).tolist():
            before = int(doc[j - 1]) if j else None
            for word, starts in self.places[int(hashes[j])].items():
                if word == before:
                    continue  # a run that began earlier
                for item, i in starts:
                    n = common_length(self.items[item][i:], doc[j:])
                    if n >= self.run:
                        runs[item].append((-n, i, j))
        found = []
        for item, shared in runs.items():
            words = len(self.items[item])
            if -sum(n for n, _, _ in shared) >= self.coverage * words:
                covered = tile(self.items[item], doc, shared, self.run)
                if covered >= self.coverage * words:
                    found.append((self.ids[item], covered, words))
        return found


def _blocks(benchmark: DataFrame, run: int, coverage: float) -> Iterator[Benchmark]:
    """The items in blocks of bounded size, so that any number of them fits."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // BLOCK_BYTES) + 1
    for k in range(parts):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k)
        yield Benchmark([(r["item_id"], r["text"]) for r in block.collect()], run, coverage)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, run: int = 5, coverage: float = 0.8) -> DataFrame:
    """Documents that contain benchmark items.

    Words are runs of letters, digits and underscores, in lower case.  Returns
    ``doc_id``, ``item_id``, ``covered`` and ``words`` (of the item) for every
    pair in which tiles of ``run`` words or more cover at least the share
    ``coverage`` of the item.  Null texts, and items of fewer than ``run``
    words, match nothing.
    """
    schema = "doc_id long, item_id long, covered long, words long"
    found = None
    for block in _blocks(benchmark, run, coverage):
        held = docs.sparkSession.sparkContext.broadcast(block)

        def batches(rows: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                hits = [(doc.as_py(), *leak) for doc, text in zip(batch.column(0), batch.column(1))
                        for leak in held.value.leaks(text.as_py())]
                if hits:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*hits)],
                                                     ["doc_id", "item_id", "covered", "words"])

        part = docs.select("doc_id", "text").mapInArrow(batches, schema)
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, run: int = 5, coverage: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    place = docs.columns.index("text")
    for block in _blocks(benchmark, run, coverage):
        held = docs.sparkSession.sparkContext.broadcast(block)

        def batches(rows: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                yield batch.filter(pa.array([not held.value.leaks(t.as_py()) for t in batch.column(place)], pa.bool_()))

        docs = docs.mapInArrow(batches, docs.schema)
    return docs
