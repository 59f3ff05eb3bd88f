"""Shards in the order of a Hilbert curve over several metadata columns.

Each column is cut at its quantiles into ``2**bits`` steps, which places a row
in a cell of a grid.  Rows are sorted by their cell's place on the Hilbert
curve through the grid, and the order is cut into runs of equal length.  Rows
close on the curve are close in every column, so the files of a shard have
narrow minima and maxima in all of them, and filters on any column skip files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinewire.llm.corpus import saved
from cinewire.operators.positions import with_global_position, with_running_total


def _text_cuts(df: DataFrame, name: str, steps: int) -> list[str]:
    """The values of a text column at its quantiles, by its whole values; at most ``steps``."""
    values = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    summed = with_running_total(values, "value", "n", "last")
    total = summed.agg(F.max("last")).first()[0] or 1
    at_cut = F.expr(f"last * {steps} div {total} > (last - n) * {steps} div {total}")
    return sorted((r.value for r in summed.where(at_cut).select("value").collect()), key=str.encode)


def _steps(df: DataFrame, columns: Sequence[str], bits: int) -> list[Column]:
    """Each column's quantile step, from 0 (nulls too) to ``2**bits - 1``."""
    steps = 1 << bits
    texts = {c for c in columns if isinstance(df.schema[c].dataType, T.StringType)}
    numbers = [F.percentile_approx(F.col(c).cast("double"), [k / steps for k in range(1, steps)], 1000).alias(c)
               for c in columns if c not in texts]
    found = df.select(*numbers).first() if numbers else None

    def step(column: str) -> Column:
        kind, cuts = ("string", _text_cuts(df, column, steps)) if column in texts else (
            "double", sorted({float(x) for x in found[column] or []}))
        value = F.col(column).cast(kind)
        below = F.filter(F.array(*map(F.lit, cuts)).cast(f"array<{kind}>"), lambda cut: cut < value)
        return F.when(value.isNull(), 0).otherwise(F.least(F.size(below), F.lit(steps - 1)))

    return [step(column) for column in columns]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def curve_index(axes: Sequence[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a grid cell with ``bits`` bits per axis.

    Works on all axes at once, from the highest bit down: where an axis has the
    bit set, the lower bits of the first axis are inverted, else they are
    exchanged with the axis's own.  A Gray code of the result orders the cells.
    """
    n = len(axes)
    inner = [(1 << b, d) for b in range(bits - 1, 0, -1) for d in range(n)]
    turns = F.array(*(F.struct(F.lit(q).alias("q"), F.lit(d).alias("d")) for q, d in inner))

    def turn(x: Column, step: Column) -> Column:
        low, own = step["q"] - 1, F.get(x, step["d"])
        swap = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        return F.transform(x, lambda v, i: F.when(
            own.bitwiseAND(step["q"]) != 0, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v)).otherwise(
            F.when((i == 0) | (i == step["d"]), v.bitwiseXOR(swap)).otherwise(v)))

    turned = F.aggregate(turns, F.array(*(a.cast("int") for a in axes)), turn) if inner else F.array(*axes)
    gray = _with(turned, lambda x: F.transform(x, lambda v, i: F.aggregate(
        F.slice(x, 1, i + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b))))
    places = F.array(*(F.struct(F.lit(b).alias("b"), F.lit(d).alias("d"))
                       for b in range(bits - 1, -1, -1) for d in range(n)))
    masks = F.array(*(F.lit(1 << b) for b in range(bits - 1, 0, -1))) if bits > 1 else F.array().cast("array<int>")

    def index(x: Column) -> Column:
        flip = F.aggregate(masks, F.lit(0), lambda t, q: F.when(
            F.get(x, F.lit(n - 1)).bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))
        return _with(flip, lambda f: F.aggregate(places, F.lit(0).cast("long"), lambda out, p: out * 2 + F.call_function(
            "shiftright", F.get(x, p["d"]).bitwiseXOR(f), p["b"]).bitwiseAND(F.lit(1))))

    return _with(gray, index)


def _copies_together(rows: DataFrame, total: int) -> DataFrame:
    """``rows`` with ``curve`` at the first place that a row of the same text has.

    Texts are told apart by checksum and size; null texts are copies too.
    """
    text = F.coalesce("text_crc32", F.lit(-1))
    copies = saved(rows.groupBy(text.alias("text"), F.col("size").alias("text_size"))
                   .agg(F.min("curve").alias("first"), F.count("*").alias("n")).where("n > 1"))
    same, own = (text == F.col("text")) & (F.col("size") == F.col("text_size")), rows.columns
    # At most a thousand texts make up more than a thousandth of the rows each; their rows aren't moved.
    many = F.col("n") * 1000 > total
    near = rows.join(F.broadcast(copies.where(many)), same, "left")
    rest = near.where("first IS NULL").select(own).join(copies.where(~many), same, "left")
    return near.where("first IS NOT NULL").union(rest).withColumn("curve", F.coalesce("first", "curve")).select(own)


def curve_shards(docs: DataFrame, columns: Sequence[str], shards: int = 40, bits: int = 4) -> DataFrame:
    """Put all documents into ``shards`` runs along the curve through ``columns``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, none if null, plus 16
    for the record), ``text_crc32`` (null for a null text), ``law`` (always
    ``rows``: shards differ by one row at most), ``shard``, ``slot`` (place in
    the shard, from 0), ``grown_shard`` (null: rows move when shards are added)
    and ``curve``.  Equal texts stand side by side, at the first place on the curve
    that one of them has; equal cells are ordered by the text's checksum and doc_id.
    """
    rows = saved(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        curve_index(_steps(docs, columns, bits), bits).alias("curve")))
    total = max(rows.count(), 1)
    placed = with_global_position(_copies_together(rows, total), ["curve", "text_crc32", "size", "doc_id"], "position")
    shard = F.expr(f"(position - 1) * {shards} div {total}")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.expr(f"position - 1 - (shard * {total}L + {shards - 1}) div {shards}"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "curve"))
