"""Document quality as an ordinal grade, learned from rated documents.

A cumulative-link model gives each text one score, a weighted sum over its
hashed words, and shares the weights among all grades.  Ordered thresholds on
the score separate the grades: P(grade > k) = sigmoid(score - threshold[k]).
The expected grade ranks documents, and a tail probability selects them.

One word can settle the lowest grade, however long and good the rest of a text
is, which a sum over all words can't express.  Words that clearly mark that grade
are therefore kept beside the model, and texts that hold one are marked.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 20
# Long texts have more words: their sum is divided by this power of the number.
DAMPING = 0.25
TOKEN = re.compile(r"\w+|[^\w\s]+")
GRADED = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("expected_grade", T.DoubleType()),
    T.StructField("tail_probability", T.DoubleType()), T.StructField("likely", T.BooleanType()),
    T.StructField("marked", T.BooleanType()), T.StructField("selected", T.BooleanType())])


class _Buckets(dict):
    """Buckets of words seen so far."""

    def __missing__(self, word: str) -> int:
        bucket = zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS
        if len(self) < 1 << 19:
            self[word] = bucket
        return bucket


_bucket_of = _Buckets()


def features(text: str | None) -> np.ndarray:
    """Buckets of the different words and runs of signs in a text, lower case."""
    words = set(TOKEN.findall((text or "").lower()))
    return np.unique(np.fromiter(map(_bucket_of.__getitem__, words), np.int32, len(words)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Weights shared by all grades, the thresholds between them, and the words that mark the lowest.

    ``usual`` is, for each threshold, the tail probability that nearly all held-out
    texts beyond it reach.
    """

    weights: np.ndarray
    thresholds: np.ndarray
    marking: np.ndarray
    usual: np.ndarray

    def tails(self, found: list[np.ndarray]) -> np.ndarray:
        """P(grade > k) for each text (rows) and threshold k (columns)."""
        score = np.array([self.weights[f].sum() * max(len(f), 1) ** -DAMPING for f in found])
        return sigmoid(score[:, None] - self.thresholds)

    def marked(self, found: list[np.ndarray]) -> np.ndarray:
        """Whether each text holds a word that marks the lowest grade."""
        return np.array([self.marking[f].any() for f in found], bool)


def marking_words(columns: np.ndarray, lowest: np.ndarray, deviations: float = 4.0) -> np.ndarray:
    """For each word whether it marks the lowest grade.

    ``columns`` are words and ``lowest`` whether their text has the lowest
    grade.  A word marks it if more than half of its texts have it, even at the
    lower end of the Wilson interval of so many standard ``deviations``.
    """
    n = np.maximum(np.bincount(columns, minlength=BUCKETS), 1)
    low = np.bincount(columns, lowest, BUCKETS)
    share, z = low / n, deviations ** 2 / n
    least = (share + z / 2 - np.sqrt(z * (share * (1 - share) + z / 4))) / (1 + z)
    return least > 0.5


def fit(found: list[np.ndarray], grades: np.ndarray, n_grades: int,
        rounds: int = 200, rate: float = 0.1, decay: float = 1e-4, least_rows: int = 20) -> OrdinalModel:
    """Maximum likelihood by gradient steps of adaptive size (Adam) over all rows.

    Words in fewer than ``least_rows`` texts get no weight: they would only
    explain what a few texts were rated by chance.
    """
    sizes = np.array([len(f) for f in found])
    columns = np.concatenate(found)
    rows = np.repeat(np.arange(len(found)), sizes)
    common = np.bincount(columns, minlength=BUCKETS)[columns] >= least_rows
    columns, rows = columns[common], rows[common]
    scale = np.maximum(sizes, 1.0) ** -DAMPING
    counts = np.bincount(grades, minlength=n_grades) + 1.0
    above = 1 - np.cumsum(counts)[:-1] / counts.sum()
    # First threshold, then the logarithms of the gaps, which keeps them in order.
    start = -np.log(above / (1 - above))
    x = np.r_[np.zeros(BUCKETS), start[:1], np.log(np.maximum(np.diff(start), 1e-3))]
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, rounds + 1):
        gaps = np.exp(x[BUCKETS + 1:])
        thresholds = x[BUCKETS] + np.r_[0, np.cumsum(gaps)]
        score = np.bincount(rows, x[columns], len(found)) * scale
        # P(grade) = upper - lower, where both are cumulative probabilities.
        upper = np.c_[sigmoid(thresholds - score[:, None]), np.ones(len(found))][np.arange(len(found)), grades]
        lower = np.c_[np.zeros(len(found)), sigmoid(thresholds - score[:, None])][np.arange(len(found)), grades]
        share = np.maximum(upper - lower, 1e-9)
        high, low = upper * (1 - upper) / share, lower * (1 - lower) / share
        by_threshold = (np.bincount(grades, low, n_grades)[1:] - np.bincount(grades, high, n_grades)[:-1]) / len(found)
        by_gap = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.r_[np.bincount(columns, ((high - low) * scale)[rows], BUCKETS) / len(found) + decay * x[:BUCKETS],
                         by_gap[:1], by_gap[1:] * gaps]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        x -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return OrdinalModel(x[:BUCKETS], x[BUCKETS] + np.r_[0, np.cumsum(np.exp(x[BUCKETS + 1:]))],
                        marking_words(columns, grades[rows] == 0), np.zeros(n_grades - 1))


def usual_tails(model: OrdinalModel, found: list[np.ndarray], grades: np.ndarray, most_lost: float) -> np.ndarray:
    """For each threshold the tail probability that all but ``most_lost`` of the texts beyond it reach.

    Without such texts it is 0, which every text reaches.
    """
    tails = model.tails(found)
    beyond = [tails[grades > k, k] for k in range(tails.shape[1])]
    return np.array([np.quantile(t, most_lost, method="lower") if len(t) else 0.0 for t in beyond])


def train(rated: DataFrame, n_grades: int = 3, most_rows: int = 10_000, most_lost: float = 0.005) -> OrdinalModel:
    """Fit on about ``most_rows`` rows of ``doc_id``, ``text`` and ``grade``.

    Rows are chosen by the hash of ``doc_id``.  Every fifth of them is held out of
    the fit, to learn which probability all but ``most_lost`` of better texts reach.  Null texts and grades are left
    out; grades run from 0 to ``n_grades - 1``.  With fewer than five rows every grade is
    equally likely for every text.
    """
    rated = rated.where("text is not null and grade is not null")
    share = min(1.0, most_rows / max(rated.count(), 1))
    chosen = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [features(text.as_py()).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())],
                                             ["doc_id", "grade", "found"])

    rows = sorted(chosen.select("doc_id", "text", F.col("grade").cast("int").alias("grade"))
                  .mapInArrow(batches, "doc_id long, grade int, found binary").collect())
    found = [np.frombuffer(r["found"], np.int32) for r in rows]
    grades = np.array([r["grade"] for r in rows], int)
    if len(rows) < 5:
        even = np.arange(1, n_grades) / n_grades
        return OrdinalModel(np.zeros(BUCKETS), np.log(even / (1 - even)), np.zeros(BUCKETS, bool), np.zeros(n_grades - 1))
    held = np.arange(len(rows)) % 5 == 4
    model = fit([f for f, h in zip(found, held) if not h], grades[~held], n_grades)
    return replace(model, usual=usual_tails(model, [f for f, h in zip(found, held) if h], grades[held], most_lost))


def graded(docs: DataFrame, model: OrdinalModel, least_grade: int = 1) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``tail_probability``, ``likely``, ``marked`` and ``selected``.

    ``tail_probability`` is that of ``least_grade`` or better; a document is
    ``likely`` if it reaches what nearly all held-out documents of such grades do.
    ``marked`` documents hold a word that marks the lowest grade.  Those likely and not
    marked are ``selected``.  A null text is judged as an empty one, and repeated rows
    each get their own result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [features(text.as_py()) for text in batch.column(1)]
            tails = shared.value.tails(found).reshape(len(batch), -1)
            tail, marked = tails[:, least_grade - 1], shared.value.marked(found)
            likely = tail >= shared.value.usual[least_grade - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (tails.sum(-1), tail, likely, marked, likely & ~marked))], GRADED.names)

    return docs.select("doc_id", "text").mapInArrow(batches, GRADED)
