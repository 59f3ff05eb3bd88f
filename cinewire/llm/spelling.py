"""Group the spellings of a word: words one edit apart, the rare under the frequent.

The distinct words are compared along sorted lists.  One word's edit matrix is
kept as a band of three cells a row, one row per letter of the word it is
compared with.  The next word of the list starts from the rows of the letters it
shares with the one before, and as soon as a row is beyond one edit, all words
with the same beginning are skipped.

Words come together in blocks.  One edit lies in one place, so two such words
agree before and after it: a block holds the words that agree outside a piece of
them.  Blocks start as halves; one with too many words is cut into smaller
pieces, until its words differ by a letter or two.  So all pairs are found, and
no task holds more than a bounded list.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinewire.llm.corpus import saved

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words of a block that one task compares at once.
BLOCK_WORDS = 1_000
AFTER_ALL = "\U0010ffff"  # sorts after every letter
NO_LETTER = "\0"
FAR = 2  # any distance above one edit


def letter_runs(docs: DataFrame, least: int = 7) -> DataFrame:
    """Every run of ``least`` or more letters of each text: ``doc_id``, ``word``.

    A-Z are lower-cased.  Null texts have none; repeats are kept.
    """
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(words).alias("word"))


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of all pairs of the sorted, distinct ``words`` that are one edit apart."""
    shared = [0] * len(words)
    for k in range(1, len(words)):
        a, b = words[k - 1], words[k]
        most = min(len(a), len(b))
        while shared[k] < most and a[shared[k]] == b[shared[k]]:
            shared[k] += 1
    for k, query in enumerate(words):
        # A row holds the distances to one letter fewer, as many and one more of the query.
        rows = [(FAR, 0, 1)]
        letters = query + NO_LETTER * 3
        last_depth = len(query) + 1
        other, keep = k + 1, 0
        while other < len(words):
            word = words[other]
            del rows[keep + 1:]
            less, equal, more = rows[-1]
            for depth in range(keep + 1, len(word) + 1):
                letter = word[depth - 1]
                less = min(less + (letters[depth - 2] != letter), equal + 1)
                equal = min(equal + (letters[depth - 1] != letter), more + 1, less + 1)
                more = min(more + (letters[depth] != letter), equal + 1)
                if less > 1 and equal > 1 and more > 1 or depth > last_depth:
                    other = bisect_left(words, word[:depth] + AFTER_ALL, other + 1)
                    break
                rows.append((less, equal, more))
            else:
                place = len(query) - len(word) + 1
                if 0 <= place <= 2 and rows[-1][place] == 1:
                    yield k, other
                other += 1
            if other < len(words):
                keep = min(shared[other], len(rows) - 1)


def _first_difference(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs one edit apart of rows sorted by block (short, start, stop, word, n, block)."""
    def rows():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    found: list[tuple] = []
    for _, block in groupby(rows(), key=lambda row: row[5]):
        block = list(block)
        short, start, stop = block[0][:3]
        if len(block) < 2:
            continue
        # Outside the piece all words of the block agree, so the piece is compared alone.
        inside = sorted((word[start:len(word) - short + stop], word, n) for _, _, _, word, n, _ in block)
        for a, b in one_edit_apart([piece for piece, _, _ in inside]):
            (_, one, one_n), (_, two, two_n) = inside[a], inside[b]
            if min(len(one), len(two)) != short:
                continue  # two of the longer words: their own blocks have them
            place = _first_difference(one, two)
            if start <= place < stop or place == stop == short:  # else another piece has them
                found += [(one, two, two_n), (two, one, one_n)]
        if len(found) > 20_000:
            yield _table(found)
            found = []
    yield _table(found)


def _table(found: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch({
        "word": pa.array([f[0] for f in found], pa.string()), "near": pa.array([f[1] for f in found], pa.string()),
        "near_n": pa.array([f[2] for f in found], pa.int64())})


def _in_pieces(words: DataFrame, start: Column, stop: Column) -> DataFrame:
    """Two rows per word, for either half of the piece from ``start`` to ``stop``."""
    middle = F.expr("(start + stop) div 2").cast("int")
    halves = F.array(F.struct(F.col("start"), middle.alias("stop")), F.struct(middle.alias("start"), F.col("stop")))
    piece = (words.withColumn("start", start).withColumn("stop", stop)
             .withColumn("half", F.explode(halves)).select("word", "n", "short", "half.*"))
    before = F.substring("word", F.lit(1), F.col("start"))
    after = F.substring("word", F.length("word") - F.col("short") + F.col("stop") + 1, F.col("short") - F.col("stop"))
    return piece.select("short", "start", "stop", "word", "n",
                        F.concat_ws("|", before, after, F.col("short").cast("string")).alias("block"))


def near_words(counts: DataFrame, block_words: int | None = None) -> DataFrame:
    """All pairs of different words one edit apart, in both directions.

    ``counts`` holds distinct words (``word``) and their number (``n``).  An edit
    is one code point more, less or another.  Returns ``word``, ``near``,
    ``near_n``.
    """
    block_words = block_words or BLOCK_WORDS
    # A word is compared with words of its length, of one more, and of one less.
    lengths = F.array(F.length("word"), F.length("word") - 1)
    words = counts.select("word", "n", F.explode(lengths).alias("short"))
    waiting = saved(_in_pieces(words, F.lit(0), F.col("short")))
    ready = []
    while True:
        sizes = waiting.groupBy("block").agg(F.count("*").alias("words"), F.max(F.col("stop") - F.col("start")).alias("width"))
        crowded = saved(sizes.where((F.col("words") > block_words) & (F.col("width") > 1)).select("block"))
        if crowded.isEmpty():
            ready.append(waiting)
            break
        ready.append(waiting.join(crowded, "block", "left_anti").select(*waiting.columns))
        again = waiting.join(crowded, "block", "left_semi")
        waiting = saved(_in_pieces(again.select("word", "n", "short", "start", "stop"), F.col("start"), F.col("stop")))
    blocks = ready[0]
    for more in ready[1:]:
        blocks = blocks.union(more)
    return (blocks.repartition("block").sortWithinPartitions("block")
            .mapInArrow(_pairs, "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word on each word's way from form to form (word, root).

    Every step at least multiplies the count, so the ways are short and have no
    loops; each round doubles the steps taken.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_forms(runs: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Which more frequent word each word is likely a spelling of.

    ``runs`` has one row per occurrence (``word``); nulls are left out.  Words have
    ``least_letters`` code points and ``least_count`` occurrences or more.  A
    word's ``form`` is its most frequent near word (ties: the first by code
    point), if that has ``ratio`` times its occurrences; else null.  ``root`` is
    the end of the way from form to form, the word itself if it has none.
    Returns also ``n``, ``n_near`` (near words) and ``form_n``.  ``ratio`` is 2 or more.
    """
    counts = saved(runs.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= least_count))
    # The smallest of (-n, word) is the most frequent, then the first by code point.
    best = saved(near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    judged = counts.join(best, "word", "left")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    forms = saved(judged.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(is_form, F.col("best.near")).alias("form"),
                                F.when(is_form, -F.col("best.less")).alias("form_n")))
    return (forms.join(_roots(forms.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
