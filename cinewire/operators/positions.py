"""Global row positions and running totals without a single-partition window.

A window with no partition key sends every row to one task.  Instead the rows
are partitioned by ranges of the ordering columns, sorted within each range
and written to the checkpoint folder once.  One small row per range then gives
the total before it, which is added to the place inside the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinewire.session import ensure_checkpoint_dir


def _in_ranges(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` sorted in ranges of ``order``: ``_range`` and ``_index`` (from 0) of each row."""
    ensure_checkpoint_dir(df.sparkSession)
    # The lower 33 bits of a generated id number the rows of a partition in their order.
    return (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("_range", F.spark_partition_id())
            .withColumn("_index", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
            .checkpoint())


def _with_offset(ranged: DataFrame, weight: Column) -> DataFrame:
    """``ranged`` with ``_offset``, the total weight of all earlier ranges."""
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.sum(weight).alias("_s"))
               .select("_range", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_offset")))
    return ranged.join(F.broadcast(offsets), "_range")  # one row per partition


def with_running_total(df: DataFrame, order_col: str, weight_col: str, out_col: str) -> DataFrame:
    """``df`` plus the running sum of the integer column ``weight_col`` in
    ``order_col`` order, inclusive of the row itself.

    ``order_col`` must be unique, so the order is total.
    """
    weight = F.col(weight_col).cast("long")
    inside = Window.partitionBy("_range").orderBy("_index").rowsBetween(Window.unboundedPreceding, 0)
    return (_with_offset(_in_ranges(df, [order_col]), weight)
            .withColumn(out_col, (F.col("_offset") + F.sum(weight).over(inside)).cast("long"))
            .drop("_range", "_index", "_offset"))


def with_global_position(df: DataFrame, order: str | list[str], position_col: str = "position") -> DataFrame:
    """``df`` plus the 1-based position of each row in the order of ``order``.

    The ordering columns together must be unique.
    """
    ranged = _in_ranges(df, [order] if isinstance(order, str) else order)
    return (_with_offset(ranged, F.lit(1).cast("long"))
            .withColumn(position_col, (F.col("_offset") + F.col("_index") + 1).cast("long"))
            .drop("_range", "_index", "_offset"))


def exact_median(df: DataFrame, col: str) -> float | None:
    """Exact median of a numeric column (mean of the middle two when even).

    Values are counted per distinct value, the counts get a running total,
    and only the one or two values at the middle positions reach the driver.
    """
    values = df.select(F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counted = values.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    n = counted.agg(F.sum("_c")).first()[0]
    if not n:
        return None
    lo, hi = (n + 1) // 2, n // 2 + 1
    cumulative = with_running_total(counted, "_v", "_c", "_last")

    def hit(k: int):
        return (F.col("_last") - F.col("_c") < k) & (F.col("_last") >= k)

    picks = cumulative.filter(hit(lo) | hit(hi)).select("_v", "_c", "_last").collect()

    def value_at(k: int) -> float:
        return next(r["_v"] for r in picks if r["_last"] - r["_c"] < k <= r["_last"])

    return (value_at(lo) + value_at(hi)) / 2.0
