"""Long byte strings that occur more than once in a corpus.

A suffix array would put all suffixes in order and compare neighbours.  For
strings of a fixed length, sorting a sample of the suffixes is enough:

1. *Cover.*  A sample of positions such that any two equal strings of
   ``length`` bytes are sampled at the same shift.  Positions are picked by
   content (the smallest hash of ``core`` bytes among those in the string), so
   texts need not be aligned and under one position in a hundred is taken.
2. *Names.*  The sampled suffixes are sorted by the hash of their first
   ``core`` bytes.  A name that occurs once can't lie in a repeated string.
3. *Longer names.*  Suffixes that share their sampled position form a range.
   Neighbours whose whole ranges are equal repeat as a whole; one of them
   stands for all in what follows.
4. *Merge.*  The suffixes of the remaining ranges are brought together by
   name, and equal prefixes of ``length`` bytes next to each other in their
   order mark repeated strings.

Texts are UTF-8 bytes and strings never cross from one text to another.
Strings are compared by 64-bit hashes within a name of 64 bits more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinewire.llm.corpus import byte_views, free_name, saved
from cinewire.llm.rolling import Roller, mix

# Starts hashed at once: bounds the memory that a very long text takes.
BLOCK = 1 << 20
# Of a name with more different ranges than this, every start is dealt out by
# its own string, so that a passage that many texts quote isn't one task's work.
CROWD = 1000
RANGE_FIELDS = ["name", "content", "doc_id", "start", "stop", "known"]
# What a batch already knows of a range: an earlier one has the same content, a later one
# has, another one has the same name, and one of that name stands in for it in the search.
AGAIN, MORE, SHARED, ASIDE = 1, 2, 4, 8
PREFIX_FIELDS = ["name", "doc_id", "start", "bytes", "known"]


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n, step = len(values) - width + 1, 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:n], values[width - step:width - step + n])


def sampled_ranges(text: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ranges of starts whose strings of ``length`` bytes share a sampled position.

    Yields arrays of names, hashes of a range's whole content, first starts and
    ends of the starts.  Every start lies in exactly one range.
    """
    core = length // 3
    for begin in range(0, len(text) - length + 1, BLOCK):
        part = text[begin:begin + BLOCK + length - 1]
        roller = Roller(part)
        places = np.arange(len(part) - core + 1, dtype=np.uint64)
        hashes = roller.windows(core) >> np.uint64(21) << np.uint64(21) | places
        sampled = (_least_in_window(hashes, length - core + 1) & np.uint64((1 << 21) - 1)).astype(np.int64)
        start = np.r_[0, np.flatnonzero(np.diff(sampled)) + 1]
        stop = np.r_[start[1:], len(sampled)]
        content = roller.at(start, stop + length - 1) + (stop - start).astype(np.uint64)
        yield roller.at(sampled[start], sampled[start] + core), content, start + begin, stop + begin


def _ranges(docs: DataFrame, length: int) -> DataFrame:
    """All sampled ranges, as rows.

    What ranges of a batch have in common needs no search, and is marked in
    ``known``.  Of equal ranges only the first keeps its name, and of different ones
    with one name only one is looked up by it.  So neither the copies of a text nor
    the texts that quote a passage all meet in one task.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [(k, part) for k, text in enumerate(byte_views(batch.column(1)))
                     for part in sampled_ranges(text, length)]
            if found:
                name, content, start, stop = (np.concatenate(x) for x in zip(*(part for _, part in found)))
                doc = np.repeat([k for k, _ in found], [len(part[0]) for _, part in found])
                _, first, kind, copies = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
                again = np.ones(len(content), bool)
                again[first] = False
                known = np.where(again, AGAIN, np.where(copies[kind] > 1, MORE, 0))
                name[again] = mix(name[again] + np.flatnonzero(again).astype(np.uint64))
                order = np.lexsort((content, name))
                same = name[order[1:]] == name[order[:-1]]
                known[order[:-1][same]] |= SHARED
                known[order[1:][same]] |= SHARED | ASIDE
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), pa.array(content.view(np.int64)),
                     batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(stop), pa.array(known)], RANGE_FIELDS)

    return docs.select("doc_id", "text").mapInArrow(
        batches, "name long, content long, doc_id long, start long, stop long, known long")


def _single_starts_settled(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of :func:`_equal_prefixes` with ``known``: whether a start's string is known to be repeated.

    Many single starts are compared at once.  Of those with one name only the first
    keeps it, to be compared with those of other tasks.
    """
    def settled(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        name, doc, start = (np.concatenate([b.column(k).to_numpy() for b in held]) for k in range(3))
        _, first, kind, copies = np.unique(name, return_index=True, return_inverse=True, return_counts=True)
        again = np.ones(len(name), bool)
        again[first] = False
        name[again] = mix(name[again].view(np.uint64) + np.flatnonzero(again).astype(np.uint64)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(name), pa.array(doc), pa.array(start), pa.nulls(len(name), pa.binary()),
                                           pa.array(copies[kind] > 1)], PREFIX_FIELDS)

    held: list[pa.RecordBatch] = []
    for batch in rows:
        single = batch.column(3).is_null()
        ranges = batch.filter(pc.invert(single))
        yield pa.RecordBatch.from_arrays([*ranges.columns, pa.array(np.zeros(len(ranges), bool))], PREFIX_FIELDS)
        held.append(batch.filter(single).select([0, 1, 2]))
        if sum(map(len, held)) > BLOCK:
            yield settled(held)
            held = []
    if held:
        yield settled(held)


def _equal_prefixes(ranges: DataFrame, length: int) -> DataFrame:
    """Starts of strings that other ranges of the same name have too.

    ``ranges`` has ``name``, ``doc_id``, ``start`` and the range's ``bytes``.  A
    row without bytes stands for a single start that its name tells apart.
    """

    def repeated(names: np.ndarray, docs: np.ndarray, starts: np.ndarray, known: np.ndarray,
                 texts: list[np.ndarray | None]) -> pa.RecordBatch:
        keys = [np.full(1, name) if text is None else Roller(text).windows(length) + name
                for name, text in zip(names.view(np.uint64), texts)]
        sizes = [len(k) for k in keys]
        row = np.repeat(np.arange(len(keys)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        hit = known[row]
        hit[order[1:][same]] = hit[order[:-1][same]] = True
        row, place = row[hit], place[hit]
        first = np.r_[True, (np.diff(row) != 0) | (np.diff(place) != 1)][:len(row)]
        last = np.r_[first[1:], True][:len(row)]
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[row[first]]), pa.array(starts[row[first]] + place[first]),
             pa.array(starts[row[last]] + place[last] + length)], ["doc_id", "start", "stop"])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = docs = starts = np.zeros(0, np.int64)
        known = np.zeros(0, bool)
        texts: list[np.ndarray | None] = []
        size = 0
        for batch in rows:
            names, docs, starts = (np.concatenate([old, batch.column(k).to_numpy()])
                                   for k, old in enumerate((names, docs, starts)))
            known = np.concatenate([known, batch.column(4).to_numpy(zero_copy_only=False)])
            texts += [None if x is None else np.frombuffer(x, np.uint8) for x in batch.column(3).to_pylist()]
            size += batch.nbytes
            whole = int(np.searchsorted(names, names[-1])) if len(names) else 0  # the last name may go on
            if size > BLOCK and whole:
                yield repeated(names[:whole], docs[:whole], starts[:whole], known[:whole], texts[:whole])
                names, docs, starts, known, texts = (x[whole:] for x in (names, docs, starts, known, texts))
                size = sum(8 if text is None else len(text) for text in texts)
        if texts:
            yield repeated(names, docs, starts, known, texts)

    return (ranges.select("name", "doc_id", "start", "bytes")
            .mapInArrow(_single_starts_settled, "name long, doc_id long, start long, bytes binary, known boolean")
            .repartition("name").sortWithinPartitions("name")
            .mapInArrow(batches, "doc_id long, start long, stop long"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Byte spans ``start``, ``stop`` of each ``doc_id`` that repeated strings cover.

    A string of ``length`` bytes is repeated if it starts anywhere else too,
    in the same text or in another; spans may overlap.  Texts that are null or
    shorter than ``length`` have none.
    """
    def known(flag: int) -> Column:
        return F.col("known").bitwiseAND(F.lit(flag)) > 0

    order = Window.partitionBy(F.when(known(ASIDE), F.col("content")).otherwise(F.col("name"))).orderBy("content", "doc_id", "start")
    before, after = F.lag("content").over(order), F.lead("content").over(order)
    marked = saved(
        _ranges(docs, length).select(
            "name", "doc_id", "start", "stop",
            (known(AGAIN) | F.coalesce(before == F.col("content"), F.lit(False))).alias("again"),
            (known(MORE) | F.coalesce(after == F.col("content"), F.lit(False))).alias("more"),
            (known(SHARED) | before.isNotNull() | after.isNotNull()).alias("shared"))
        .where("shared or again or more").drop("shared"))
    whole = marked.where("again or more").select("doc_id", "start", (F.col("stop") + (length - 1)).alias("stop"))
    rest = marked.where("not again")
    crowded = saved(rest.groupBy("name").count().where(F.col("count") > CROWD)
                    .select("name", F.lit(True).alias("crowded")))
    text = "substring(cast(text as binary), int({} + 1), int({}))"
    rest = (rest.join(crowded, "name", "left").join(docs.select("doc_id", "text"), "doc_id")
            .withColumn("at", F.explode(F.expr("if(crowded, sequence(start, stop - 1), array(start))")))
            .select("doc_id", F.col("at").alias("start"),
                    F.expr(f"if(crowded, xxhash64(name, {text.format('at', length)}), name)").alias("name"),
                    F.expr(f"if(crowded, null, {text.format('start', f'stop - start + {length - 1}')})").alias("bytes")))
    return whole.union(_equal_prefixes(rest, length))


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _kept(text: np.ndarray, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]))


def _with_spans(docs: DataFrame, length: int, name: str) -> DataFrame:
    """``docs`` with the repeated spans of each row's own text.

    Rows are told apart by id and text, so neither a repeated nor a null id
    passes the spans of one text to another.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    spans = (repeated_spans(keyed.select(F.col(key).alias("doc_id"), "text"), length)
             .groupBy(F.col("doc_id").alias(key)).agg(F.collect_set(F.struct("start", "stop")).alias(name)))
    return keyed.join(spans, key, "left").select(*docs.columns, name)


def removal_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """What removing every repeated string of ``length`` bytes does to each text.

    Returns per document ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (separate removed runs), ``kept_sha256`` of the bytes that remain and these as
    ``text``, without characters that a cut leaves incomplete.  A null text counts
    as empty.  Rows that share an id or have none are judged each by its own text.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text, found in zip(byte_views(batch.column(1)), batch.column(2).to_pylist()):
                spans = _merged(found)
                kept = _kept(text, spans)
                out.append((len(text), sum(b - a for a, b in spans), len(spans),
                            hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            columns = [pa.array(x) for x in zip(*out)] or [pa.array([], t) for t in (
                pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    return _with_spans(docs.select("doc_id", "text"), length, "spans").mapInArrow(
        batches, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with every repeated string of ``length`` bytes cut from ``text``.

    A character that a cut leaves incomplete goes too, ``n_chars`` (if there)
    is counted anew, and a document of which nothing is left is dropped.
    Documents without repeated strings stay as they are, null texts included.
    """
    spans = free_name(docs, "spans")
    names, place = docs.columns, docs.columns.index("text")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(place).to_pylist()
            for k, (text, found) in enumerate(zip(byte_views(batch.column(place)), batch.column(spans).to_pylist())):
                if found:
                    texts[k] = _kept(text, _merged(found)).decode("utf-8", "ignore")
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array(texts, pa.string())
            left = pa.array([not found or bool(text) for text, found in zip(texts, batch.column(spans).to_pylist())],
                            pa.bool_())
            yield pa.RecordBatch.from_pydict({name: columns[name] for name in names}).filter(left)

    out = _with_spans(docs, length, spans).mapInArrow(batches, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))
    return out
