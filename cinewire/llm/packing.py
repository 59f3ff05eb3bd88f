"""Training sequences packed by best fit, with several permitted lengths.

Documents are dealt at random into groups of bounded size, and each group is
packed on its own, longest pieces first.  A piece goes into the open bin that
it fills best; if none has room, a bin opens with the length that costs least
for this piece.  At the end every bin shrinks to the smallest length that
holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinewire.llm.corpus import saved

LENGTHS = (512, 1024, 2048, 4096)
# Pieces packed together; more would fill the bins no better.
GROUP_ROWS = 4096


def opening_length(size: int, lengths: Sequence[int], fixed_cost: float) -> int:
    """The length of a new bin that costs least per token it is likely to hold.

    A bin costs its length plus ``fixed_cost``.  What a first piece leaves free
    fills up only if pieces that small are still to come, which is taken to be
    likelier the larger the room is against the piece.
    """
    def cost(length: int) -> float:
        room = length - size
        filled = size + room * room / (room + size)
        return (length + fixed_cost) / filled

    return min((length for length in lengths if length >= size), key=lambda length: (cost(length), length))


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, fixed_cost: float = 32) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each piece, and the final length of each bin.

    ``sizes`` must not exceed the largest length.
    """
    lengths = sorted(lengths)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    open_bins: dict[int, list[int]] = {}  # by free room
    rooms = 0  # bit r is set if a bin has r tokens of room
    for k in np.argsort(-np.asarray(sizes, np.int64), kind="stable").tolist():
        size = int(sizes[k])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = opening_length(size, lengths, fixed_cost), len(used)
            used.append(0)
        bins[k], offsets[k] = chosen, used[chosen]
        used[chosen] += size
        if room > size:
            open_bins.setdefault(room - size, []).append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets, np.asarray(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)


def packed_sequences(sizes: DataFrame, lengths: Sequence[int] = LENGTHS, fixed_cost: float = 32) -> DataFrame:
    """Places of all documents in training sequences.

    ``sizes`` has ``doc_id`` and ``n_tokens``.  A document longer than the
    largest length is cut into pieces of that length and a rest.  Returns one
    row per piece: ``doc_id``, ``piece`` (from 0), ``first_token`` and
    ``n_tokens`` of the piece, the sequence (``pack_group``, ``bin``), the
    ``bin_offset`` of the piece in it and the sequence's ``bin_length``.  A
    document without tokens (or with a null count) has one row with a null bin.
    """
    largest, sizes = max(lengths), saved(sizes.select("doc_id", "n_tokens"))
    count = F.greatest(F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)), F.lit(0))
    pieces = (sizes.select("doc_id", count.alias("total"))
              .withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("total") / largest) - 1, F.lit(0)).cast("int"))))
              .withColumn("first_token", F.col("piece").cast("long") * largest)
              .withColumn("n_tokens", F.least(F.col("total") - F.col("first_token"), F.lit(largest)))
              .drop("total"))
    groups = sizes.count() // GROUP_ROWS + 1
    schema = ("doc_id long, piece int, first_token long, n_tokens long, "
              "pack_group long, bin long, bin_offset long, bin_length long")

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        full = rows["n_tokens"] > 0
        bins, offsets, final = pack(rows.loc[full, "n_tokens"].tolist(), lengths, fixed_cost)
        for name, values in (("bin", bins), ("bin_offset", offsets), ("bin_length", final[bins] if len(bins) else bins)):
            rows[name] = pd.Series(values, index=rows.index[full], dtype="Int64").reindex(rows.index)
        return rows

    return (pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("pack_group").applyInPandas(lambda rows: fill(rows)[[c.split()[0] for c in schema.split(", ")]], schema))
