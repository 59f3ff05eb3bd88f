"""Exact token counts of a byte-pair piece model, computed over whole batches.

A batch's different words are laid out as one flat array of symbols with the
start of each word.  In every round each word applies its pair of lowest rank
(the leftmost, if it occurs twice), all words at the same time, until no word
has a pair to merge.  Symbols that survive are tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

SPACE, LINE_BREAK = "▁", "\n"
NORMAL, USER_DEFINED, UNUSED = 1, 4, 5
# Different words whose counts a task remembers.
KNOWN_WORDS = 1 << 19
# Words merged at once, which bounds the memory for their symbols.
MERGED_WORDS = 1 << 14
NO_RANK = np.int64(1 << 62)


class PieceCounter:
    """Counts tokens as the library for piece models does, without special tokens."""

    def __init__(self, model_file: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        spec, trainer = model.normalizer_spec, model.trainer_spec
        pieces = [(p.piece, p.score) for p in model.pieces if p.type == NORMAL]
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or spec.precompiled_charsmap
                or spec.remove_extra_whitespaces or not spec.escape_whitespaces
                or trainer.treat_whitespace_as_suffix or not spec.add_dummy_prefix
                or any(p.type in (USER_DEFINED, UNUSED) for p in model.pieces)
                or any(SPACE in p.lstrip(SPACE) or LINE_BREAK in p[:-1] + p[1:] for p, _ in pieces)):
            raise ValueError(f"{model_file}: only byte-pair models with byte fallback, plain spaces before "
                             "words and no own normalisation are supported")
        order = {score: k for k, score in enumerate(sorted({s for _, s in pieces}, reverse=True))}
        rank = {p: order[s] for p, s in pieces}
        number = {s: k for k, s in enumerate(sorted(rank.keys() | {c for p in rank for c in p}))}
        self.cost = np.array([1 if s in rank else len(s.encode()) for s in number], np.int64)
        self.n = len(number)
        # Symbols 1 to 4 above the known ones stand for unknown characters of that many bytes.
        self.cost = np.r_[self.cost, 0, 1, 2, 3, 4]
        self.symbol_of = self.n + np.repeat(np.arange(1, 5, dtype=np.int32), np.diff([0, 0x80, 0x800, 0x10000, 0x110000]))
        for c in number:
            if len(c) == 1:
                self.symbol_of[ord(c)] = number[c]
        merges = sorted((number[p[:k]] * (self.n + 5) + number[p[k:]], rank[p], number[p])
                        for p in rank for k in range(1, len(p)) if p[:k] in number and p[k:] in number)
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*merges))
        self.neighbours = np.array(sorted({number[a] * (self.n + 5) + number[b] for p in rank for a, b in zip(p, p[1:])}))
        self.known: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * (self.n + 5) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = self.pairs[at] == key
        return np.where(found, self.ranks[at], NO_RANK), self.merged[at]

    def merge(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; a word may start with spaces but has none after them."""
        if not words:
            return np.zeros(0, np.int64)
        text = "".join(words).replace(" ", SPACE)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = self.symbol_of[points].astype(np.int64)
        # Characters that no piece has side by side never merge: cut there.
        key = symbols[:-1] * (self.n + 5) + symbols[1:]
        near = np.minimum(np.searchsorted(self.neighbours, key), len(self.neighbours) - 1)
        part = np.cumsum(np.r_[True, (np.diff(word) != 0) | (self.neighbours[near] != key)][:len(symbols)])
        counts = np.zeros(len(words), np.int64)
        rank, into = np.full(len(symbols), NO_RANK), np.zeros(len(symbols), np.int64)
        changed = np.arange(len(symbols))
        while len(symbols):
            pair = changed[changed + 1 < len(symbols)]
            pair = pair[part[pair] == part[pair + 1]]
            rank[changed] = NO_RANK
            rank[pair], into[pair] = self._rank(symbols[pair], symbols[pair + 1])
            first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(symbols)]))
            over = least == NO_RANK
            np.add.at(counts, word[over], self.cost[symbols[over]])
            candidates = np.flatnonzero((rank == least) & ~over)
            chosen = candidates[np.r_[True, np.diff(part[candidates]) != 0][:len(candidates)]]
            symbols[chosen] = into[chosen]
            stay = ~over
            stay[chosen + 1] = False
            changed = np.cumsum(stay)[chosen] - 1
            changed = np.r_[changed, changed[changed > 0] - 1]
            symbols, part, word, rank, into = (x[stay] for x in (symbols, part, word, rank, into))
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        texts = pc.replace_substring(texts.cast(pa.string()).fill_null(""), SPACE, " ")
        # A line break joins no other character, so it may start a word without a space before it.
        words = pc.split_pattern(pc.replace_substring(texts, LINE_BREAK, " " + LINE_BREAK), " ")
        each = words.flatten().dictionary_encode()
        names = each.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in names if w not in self.known]
        for k in range(0, len(new), MERGED_WORDS):
            part = new[k:k + MERGED_WORDS]
            self.known.update(zip(part, self.merge([w if w.startswith(LINE_BREAK) else " " + w for w in part]).tolist()))
        tokens = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[each.indices.to_numpy()]
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        total = np.r_[0, np.cumsum(tokens)]
        out = total[ends] - total[np.r_[0, ends[:-1]][:len(ends)]]
        out[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
        # Neighbouring spaces may merge with each other: such texts are merged in runs of spaces and a word.
        spaced = pc.or_(pc.match_substring(texts, "  "), pc.starts_with(texts, " "))
        for k in np.flatnonzero(spaced.to_numpy(zero_copy_only=False)):
            out[k] = self.merge(re.findall(" *[^ ]+| +", " " + texts[k].as_py())).sum()
        return out


def model_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(docs: DataFrame, counter: PieceCounter, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of each whole text.

    A null text has no bytes and no tokens.
    """
    held = docs.sparkSession.sparkContext.broadcast(counter)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for k in range(0, len(batch), 2048):
                ids, texts = (c.slice(k, 2048) for c in batch.columns)
                tokens = held.value.count(texts)
                yield pa.RecordBatch.from_arrays(
                    [ids, pc.binary_length(texts.fill_null("")).cast(pa.int64()), pa.array(tokens),
                     pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        batches, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
