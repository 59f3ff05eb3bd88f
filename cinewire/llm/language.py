"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and
scaled to length one.  Training clusters the vectors of each language into a
few centroids; a text gets the language of the centroid with the largest
cosine, and is rejected if even that one is too far away.  How far is too far
is learned from texts held out of the clustering, and depends on a text's
number of different trigrams: short texts have small cosines in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinewire.llm.corpus import byte_views

BUCKETS = 4096
UNKNOWN = "und"
# Bytes counted at once, so that a very long text takes no more memory.
BLOCK = 1 << 20
# Bytes that belong to letters: a-z and everything outside ASCII; the rest are gaps.
LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)
# Lengths in trigrams for which the distance of held-out texts is measured.
LENGTHS = 2 ** np.arange(2, 13)
# This share of the held-out texts lies farther out than the distance taken; a
# text is rejected below ALLOWANCE times its cosine.
OUTER = 0.01
ALLOWANCE = 0.6


def trigram_counts(texts: list[np.ndarray]) -> np.ndarray:
    """Counts of hashed byte trigrams, one row of ``BUCKETS`` per lower-case text."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts):
        for begin in range(0, len(text), BLOCK):
            part = LETTERS[text[begin:begin + BLOCK + 2]]
            if begin == 0:
                part = np.concatenate([LETTERS[:1], part])
            if begin + BLOCK + 2 >= len(text):
                part = np.concatenate([part, LETTERS[:1]])
            codes = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
            codes = codes[part[1:-1] != 32] * np.uint32(0x9E3779B1) >> np.uint32(20)
            row += np.bincount(codes, minlength=BUCKETS)
    return out


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a row without trigrams stays zero."""
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Up to ``k`` centroids of unit vectors, by cosine k-means.

    Starts from the mean and from vectors far from those chosen, though not the
    farthest tenth.  A cluster of less than a twentieth of the vectors is left
    out: a few odd texts, or texts with a wrong label, are no centroid.
    """
    centres = [vectors.mean(0)]
    while len(centres) < min(k, len(vectors)):
        closeness = (vectors @ np.array(centres).T).max(1)
        centres.append(vectors[np.argsort(closeness, kind="stable")[len(vectors) // 10]])
    centres = np.array(centres)
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.array([vectors[nearest == j].sum(0) for j in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = (sums / np.maximum(norms, 1e-12))[norms[:, 0] > 0]
    sizes = np.bincount((vectors @ centres.T).argmax(1), minlength=len(centres))
    return centres[sizes >= 0.05 * len(vectors)]


def fit(counts: np.ndarray, langs: np.ndarray, clusters: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language of each centroid, the centroids and the trigrams' weights."""
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + np.float32(0.1)
    vectors = unit_vectors(counts, idf)
    parts = [(lang, cluster(vectors[langs == lang], clusters)) for lang in sorted(set(langs))]
    return ([lang for lang, centres in parts for _ in centres],
            np.concatenate([centres for _, centres in parts]).astype(np.float32), idf)


def outer_cosines(counts: np.ndarray, langs: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of different trigrams, and the cosine that held-out texts of that size reach.

    Each half of the texts is held against centroids of the other half, cut to
    every length by drawing from its trigrams.
    """
    rng, found = np.random.default_rng(0), {}
    for half in (0, 1) if len(counts) > 1 else ():
        _, centres, idf = fit(counts[half::2], langs[half::2], clusters)
        held = counts[1 - half::2]
        total = held.sum(1)
        for length in LENGTHS:
            some = held[total >= length]
            row, column = np.nonzero(some)
            drawn = np.zeros_like(some)
            drawn[row, column] = rng.binomial(some[row, column].astype(np.int64), length / total[total >= length][row])
            cosines = (unit_vectors(drawn, idf) @ centres.T).max(1)
            found.setdefault(length, []).append(np.c_[(drawn > 0).sum(1), cosines])
    parts = [np.concatenate(x) for x in found.values()]
    # Too few texts of a length say nothing about their outermost; without any, nothing is too far.
    parts = [part for part in parts if len(part) * OUTER >= 1] or [np.zeros((1, 2))]
    return np.array([np.median(part[:, 0]) for part in parts]), np.array([np.quantile(part[:, 1], OUTER) for part in parts])


@dataclass
class LanguageModel:
    """Centroids, the language of each, the trigrams' weights and :func:`outer_cosines`."""

    languages: list[str]
    centres: np.ndarray
    idf: np.ndarray
    sizes: np.ndarray
    outer: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language and cosine of the nearest centroid, and the least cosine to accept, for each text.

        A text that is null or has no letter is ``und`` with cosine 0.
        """
        lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        lettered = pc.match_substring_regex(lowered, r"\pL").to_numpy(zero_copy_only=False)
        languages, cosines, least, views = [], [], [], byte_views(lowered)
        for k in range(0, len(views), 256):
            if self.languages:
                counts = trigram_counts(views[k:k + 256])
                close = unit_vectors(counts, self.idf) @ self.centres.T
                least.append(ALLOWANCE * np.interp((counts > 0).sum(1), self.sizes, self.outer))
                languages += [self.languages[j] for j in close.argmax(1)]
                cosines.append(close.max(1))
        if not self.languages:
            return [UNKNOWN] * len(views), np.zeros(len(views)), np.zeros(len(views))
        score = np.where(lettered, np.clip(np.concatenate([[], *cosines]), 0, 1), 0.0)
        return [x if has else UNKNOWN for x, has in zip(languages, lettered)], score, np.concatenate([[], *least])

    def judge(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language and cosine of each text, and whether it is rejected."""
        languages, score, least = self.nearest(texts)
        return languages, score, (score < least) | np.array([x == UNKNOWN for x in languages], bool)


def train(labelled: DataFrame, per_language: int = 500, clusters: int = 4) -> LanguageModel:
    """Fit centroids on rows of ``text`` and ``lang``.

    About ``per_language`` different texts of each language are used, chosen by
    the hash of the text, so the work on the driver has a fixed bound per
    language.  Rows with a null in either column are ignored; without any rows
    the model knows no language.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    pick = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(BUCKETS, np.float32), np.zeros(1), np.zeros(1))
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], int((1 << 30) * min(1, per_language / r["n"])))))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            views = byte_views(pc.utf8_lower(batch.column(0)))
            packed = [trigram_counts([text])[0].astype(np.float32).tobytes() for text in views]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(packed, pa.binary())], ["lang", "counts"])

    # Sorted, so that the same rows give the same model in any order.
    rows = sorted(known.where(pick <= share[F.col("lang")]).dropDuplicates(["text", "lang"])
                  .mapInArrow(batches, "lang string, counts binary").collect())
    counts = np.stack([np.frombuffer(r["counts"], np.float32) for r in rows])
    langs = np.array([r["lang"] for r in rows])
    return LanguageModel(*fit(counts, langs, clusters), *outer_cosines(counts, langs, clusters))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A text is rejected if it has no letter, is null, or lies much farther from
    every centroid than texts of the learned languages do.  Columns of the same names are
    replaced.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    held = docs.sparkSession.sparkContext.broadcast(model)
    names, place = [*docs.columns, "lang_pred", "score", "rejected"], docs.columns.index("text")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            languages, score, rejected = held.value.judge(batch.column(place))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages, pa.string()), pa.array(score, pa.float64()),
                 pa.array(rejected, pa.bool_())], names)

    return docs.mapInArrow(batches, T.StructType([
        *docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("rejected", T.BooleanType())]))


def in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the texts that :func:`identify` rejects; every column stays as it is."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            yield batch.filter(pa.array(~held.value.judge(batch.column(place))[2]))

    return docs.mapInArrow(batches, docs.schema)
