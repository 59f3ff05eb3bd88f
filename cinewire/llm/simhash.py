"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds 64 bits that similar texts mostly share.  Finding all
fingerprints within a few bits of each other takes three steps:

1. *Embedding.*  The 64 bits are cut into 32 segments of two bits, and a
   fingerprint is placed at the vector of its segments' bit counts.  The
   Manhattan distance of two such vectors never exceeds the number of
   differing bits, so it is a lower bound.
2. *Grid join.*  The segments form ``distance + 3`` groups.  Vectors within
   the distance agree in at least three whole groups, so each choice of three
   groups is one grid, and only fingerprints in the same cell are compared.
3. *Check.*  Pairs that pass the lower bound are compared bit by bit.

Only distinct fingerprints are joined, and a crowded cell yields the links
that connect its members, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinewire.llm.components import connected_components
from cinewire.llm.corpus import free_name, saved
from cinewire.llm.rolling import mix

EVEN = np.uint64(0x5555555555555555)
ONE = np.uint64(1)
SHARED_GROUPS = 3
# Cells with more members than this are compared in blocks, each its own group.
CELL_ROWS = 4096
BATCH_ROWS = 1 << 18


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  Each run of ``words`` words, joined by spaces, is hashed with XXH64;
    a bit is set if more than half of the hashes have it.  A shorter text is
    one such run; a text without words (or null) has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    runs = zip(*(found[k:] for k in range(words))) if len(found) >= words else [found]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), seed) for run in runs), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        block = hashes[k:k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (the 64 bits as a signed long)."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found.view(np.int64))],
                                             ["doc_id", "text_hash", "fingerprint"])

    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .mapInArrow(batches, "doc_id long, text_hash long, fingerprint long"))


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """Bit counts of the 32 two-bit segments, each written in unary (0, 1, 11).

    In this form the Manhattan distance of two count vectors is the number of
    bits in which they differ.
    """
    return ((bits | (bits >> ONE)) & EVEN) | ((bits & (bits >> ONE) & EVEN) << ONE)


def grids(distance: int) -> list[np.uint64]:
    """Masks of the segment groups that each grid looks at."""
    parts = np.array_split(np.arange(32), distance + SHARED_GROUPS)
    masks = [sum(3 << (2 * int(s)) for s in part) for part in parts]
    return [np.uint64(sum(chosen)) for chosen in combinations(masks, SHARED_GROUPS)]


def _cells(prints: DataFrame, distance: int) -> DataFrame:
    masks = grids(distance)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = batch.column(0).to_numpy()
            places = segment_counts(prints.view(np.uint64))
            for k, mask in enumerate(masks):
                cell = mix((places & mask) ^ mix(np.full(1, k + 1, np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), batch.column(0)],
                                                 ["cell", "fingerprint"])

    cells = prints.select("fingerprint").mapInArrow(batches, "cell long, fingerprint long")
    large = cells.groupBy("cell").count().where(F.col("count") > CELL_ROWS)
    parts = F.coalesce(F.ceil(F.col("count") / CELL_ROWS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), "parts")
    return (cells.join(large, "cell", "left").withColumn("parts", parts)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select(F.when(F.col("parts") == 1, F.col("cell"))
                    .otherwise(F.xxhash64("cell", F.least(own, "other"), F.greatest(own, "other"))).alias("cell"),
                    "fingerprint"))


def near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs differ in at most ``distance`` bits: the bound, then the bits."""
    close = np.bitwise_count(segment_counts(a) ^ segment_counts(b)) <= distance
    close[close] = np.bitwise_count(a[close] ^ b[close]) <= distance
    return close


def _tree(members: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among ``members``, one per member at most."""
    left = members
    while len(left) > 1:
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = np.full(len(left), todo.pop(), np.uint64)
            close = near(at, left, distance)
            if close.any():
                yield at[close], left[close]
                todo.extend(left[close])
                left = left[~close]


def links_in_cells(cells: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints of each cell; rows are sorted by cell."""
    cut = np.flatnonzero(np.diff(cells)) + 1
    starts, ends = np.r_[0, cut], np.r_[cut, len(cells)]
    size = ends - starts
    found = []
    for step in range(1, 16):
        first = np.flatnonzero(np.repeat(size <= 16, size)[:-step] & (cells[:-step] == cells[step:]))
        close = near(prints[first], prints[first + step], distance)
        found.append((prints[first][close], prints[first + step][close]))
        if not len(first):
            break
    for k in np.flatnonzero(size > 16):
        found.extend(_tree(np.unique(prints[starts[k]:ends[k]]), distance))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``prints`` has a column ``fingerprint`` of distinct values.  Two
    fingerprints within the distance are linked, directly or through others
    that are pairwise within it.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def out(n: int) -> pa.RecordBatch:
            a, b = links_in_cells(cells[:n], prints[:n], distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in rows:
            cells = np.concatenate([cells, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            if len(cells) >= BATCH_ROWS:
                whole = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on
                if whole:
                    yield out(whole)
                    cells, prints = cells[whole:], prints[whole:]
        if len(cells):
            yield out(len(cells))

    return (_cells(prints, distance).repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(batches, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by ``distance`` bits or fewer.

    Returns one row per document: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest ``doc_id`` that links lead to, itself
    included.  Null, empty and blank texts share fingerprint 0 and so one
    group.  Other columns of ``docs`` are ignored; an empty table gives an
    empty result.
    """
    prints = saved(fingerprints(docs, words))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = near_links(first, distance)
    named = (links.join(first.toDF("a", "doc_a"), "a").join(first.toDF("b", "doc_b"), "b")
             .select("doc_a", "doc_b"))
    groups = connected_components(named)
    place = saved(first.join(groups, F.col("first") == F.col("node"), "left")
                  .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return prints.join(place, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` without near-duplicates: exactly one row of each group stays.

    It is the one with the smallest ``doc_id``; rows without an id come last.
    Groups depend on texts alone, so rows that share a ``doc_id`` but not their
    text are separate documents.  Of rows that agree in both, any one stays.
    """
    key = free_name(docs, "text_hash")
    prints = saved(fingerprints(docs, words))
    first = saved(prints.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("row")))
    groups = connected_components(near_links(first, distance))
    kept = (first.join(groups, F.col("fingerprint") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("row").alias("row"))
            .select(F.col("row.doc_id").alias("kept_id"), F.col("row.text_hash").alias("kept_hash")))
    hashed = docs.withColumn(key, F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(kept["kept_id"]) & (hashed[key] == kept["kept_hash"])
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", key]).select(docs.columns)
