"""Mix sources of documents to target weights.

Each source gets a share of the corpus by its weight, up to a number of passes
over the source.  Whole passes take every document; what is left of a target is
a weighted sample without replacement after Efraimidis and Spirakis: each
document draws an exponential key, scaled by its quality weight, and documents
are taken in the order of their keys until the target is reached.

Keys come from a hash, so reruns draw the same sample.  The order is sorted in
ranges over the cluster; only sums per range and source are added up to find
where a source's sample ends, so a source may hold most of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinewire.llm.corpus import saved
from cinewire.operators.positions import with_global_position

WORD = r"[^\x20\x09-\x0D]+"
# Sources in a table that is sent to every executor; more are joined by a shuffle.
MOST_BROADCAST = 10_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], passes: int) -> DataFrame:
    """``sizes`` (source, source_size) with the ``target`` of each source.

    Sources take ``weights`` in turn, by code point and null last.  A target is
    at most ``passes`` times its source; what a source can't take goes to the
    others by their weights, until none is above.
    """
    placed = with_global_position(sizes.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"])
    turn = (F.col("position") - 1) % len(weights)
    weighted = saved(placed.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn)))
    most = F.col("source_size") * passes
    level, full, before = 0.0, F.lit(False), None
    while True:
        filled, taken, total, weight = weighted.agg(
            F.count_if(full), F.sum(F.when(full, most).otherwise(0)), F.sum("source_size"),
            F.sum(F.when(~full, F.col("weight")))).first()
        if filled == before or not weight:
            break
        level, before = (total - taken) / weight, filled
        full = F.col("weight") * level >= most
    return weighted.select("source", "source_size",
                           F.least(F.col("weight") * level, most.cast("double")).alias("target"))


def sampling_key(quality: Column, seed: int, *parts: str) -> Column:
    """An exponential key from a hash of ``parts``: the better, the sooner taken."""
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) + 0.5) / float(1 << 53)
    return -F.log(drawn) / quality


def _with_source(rows: DataFrame, by_source: DataFrame, small: bool) -> DataFrame:
    other = by_source.withColumnRenamed("source", "_source")
    return rows.join(F.broadcast(other) if small else other, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _sample_ends(rows: DataFrame, sums: DataFrame, targets: DataFrame, small: bool) -> DataFrame:
    """The last row taken of each source that has a sample (source, last).

    Only the part in which the sample ends is added up row by row.
    """
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ending = (_with_source(sums.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))), targets, small)
              .where("before < rest AND rest <= before + size").select("source", "part", "before", "rest"))
    inside = (_with_source(rows, ending.withColumnRenamed("part", "end_part"), small)
              .where(F.shiftright("row", 33) == F.col("end_part")))
    running = Window.partitionBy("source").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(running) - F.col("size") / 2
    return (inside.select("source", "end_part", F.when(middle <= F.col("rest"), F.col("row")).alias("row"))
            .groupBy("source").agg(F.max("row").alias("row"), F.max("end_part").alias("end_part"))
            # Without a row of this part the sample ends with the part before it.
            .select("source", F.coalesce("row", F.shiftleft("end_part", 33) - 1).alias("last")))


def mixed(docs: DataFrame, quality: DataFrame | None = None, weights: Sequence[float] = (5, 2, 1),
          passes: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    Needs ``doc_id``, ``text`` and ``source``; null is a source of its own.
    ``quality`` (doc_id, weight) holds positive weights: twice the weight, twice
    the rate at which a document is drawn.  Documents without one weigh 1; of
    several, the largest counts.  Returns ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (of the source) and ``taken`` (words, repeats
    counted).  The last document is taken if that brings its source nearer to
    the target, so a source misses it by half a document at most.  Repeated rows
    are documents of their own; a null or empty text has size 0 and gives nothing.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    if quality is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        best = quality.groupBy("doc_id").agg(F.max("weight").cast("double").alias("weight"))
        rows = rows.join(best, "doc_id", "left").fillna(1.0, "weight")
    order = [F.col("source").asc_nulls_last(), "key", "doc_id", "size"]
    rows = saved(rows.select("doc_id", "source", "size", sampling_key(F.col("weight"), seed, "doc_id", "size").alias("key"))
                 .repartitionByRange(*order).sortWithinPartitions(*order)
                 # The upper bits of the id number the parts, the lower 33 the rows of a part in their order.
                 .select("doc_id", "source", "size", F.monotonically_increasing_id().alias("row")))

    sums = saved(rows.groupBy("source", F.shiftright("row", 33).alias("part")).agg(F.sum("size").alias("size")))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = saved(source_targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")), weights, passes)
                    .withColumn("whole", whole)
                    .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    small = targets.count() <= MOST_BROADCAST
    ends = _sample_ends(rows, sums, targets.select("source", "rest"), small).withColumnRenamed("source", "_source")
    limits = saved(targets.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"))
    copies = F.col("whole") + (F.col("row") <= F.coalesce("last", F.lit(-1))).cast("int")
    return _with_source(rows, limits, small).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).cast("long").alias("taken"))
