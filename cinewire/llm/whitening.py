"""Whitening of embeddings, worked out once per distinct vector.

Vectors become whole numbers on a fixed grid, so equal vectors can be grouped
exactly.  A group counts as often as it has rows when means and covariance are
fitted (or once, if copies shouldn't weigh more), is whitened once, and its
result is joined back to the rows.  Sums over the corpus are exact integers;
vectors are centred before they are multiplied, so a large common offset costs
no precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinewire.llm.corpus import saved

# Directions with less than this share of the largest variance have none.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Fitted centre and principal directions of integer vectors."""

    rows: int  # weight of the fit list
    sums: list[int]  # per dimension, exact
    directions: np.ndarray  # one unit vector per column, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # share of the total variance


def on_grid(vector: Column, steps: int = 1024, shift: int = 100_000) -> Column:
    """``vector`` as whole numbers: ``steps`` to a unit, moved up by ``shift``."""
    return F.transform(vector, lambda c: (F.floor(c.cast("double") * steps) + shift).cast("long"))


def usable(vector: Column) -> Column:
    """Whether ``vector`` is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            part = batch.column(1).to_numpy() @ _matrix(batch.column(0))
            total = part if total is None else total + part
    if total is not None:
        yield pa.record_batch({"i": pa.array(range(len(total)), pa.int32()), "s": total})


def _centred_products(centre: np.ndarray):
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0)) - centre
                total += (x * batch.column(1).to_numpy()[:, None]).T @ x
        yield pa.record_batch({"i": pa.array(range(len(total)), pa.int32()), "products": list(total)})
    return products


def _added(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"i": rows["i"].iloc[:1], "products": [np.sum(np.stack(rows["products"]), axis=0)]})


def covariance(vectors: DataFrame, centre: np.ndarray, rows: int) -> np.ndarray:
    """Covariance around ``centre`` of weighted vectors (columns: vector, weight).

    Each partition multiplies its own vectors; what comes together is one
    square matrix per partition, added up row by row.
    """
    parts = vectors.mapInArrow(_centred_products(centre), "i int, products array<double>")
    lines = parts.groupBy("i").applyInPandas(_added, parts.schema).collect()  # as many as dimensions
    return np.array([line["products"] for line in sorted(lines, key=lambda line: line["i"])]) / rows


def fit(vectors: DataFrame) -> Whitening | None:
    """Centre and directions of weighted integer vectors (columns: vector, weight).

    None for an empty table.  Signs are fixed: each direction's largest entry is
    positive.
    """
    rows = vectors.agg(F.sum(vectors.columns[1])).first()[0]
    if not rows:
        return None
    sums = [r["s"] for r in vectors.mapInArrow(_sums, "i int, s long").groupBy("i").agg(
        F.sum("s").alias("s")).orderBy("i").collect()]
    variances, directions = np.linalg.eigh(covariance(vectors, np.array(sums) / rows, rows))
    variances, directions = np.maximum(variances[::-1], 0.0), directions[:, ::-1]
    largest = directions[np.abs(directions).argmax(axis=0), np.arange(len(sums))]
    total = variances.sum()
    return Whitening(rows, sums, directions * np.sign(largest), variances, variances / total if total else variances)


def _whitened(model: Whitening, components: int):
    sums = np.array(model.sums)
    kept = model.variances[:components] > NO_VARIANCE * max(model.variances[0], 1e-300)
    scale = np.where(kept, 1 / np.sqrt(np.where(kept, model.variances[:components], 1.0)), 0.0)
    turn = model.directions[:, :components] * scale

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(0))
            off = model.rows * x - sums
            if np.abs(off).max() >= (2**63 / off.shape[1]) ** 0.5:
                off = off.astype(object)  # beyond 64 bits: whole numbers of any size
            squares = (off * off).sum(axis=1)
            yield pa.record_batch({
                "x": batch.column(0), "weight": batch.column(1),
                "deviation": pa.array([str(s) for s in squares]),
                "whitened": pa.array(list((x - sums / model.rows) @ turn), pa.list_(pa.float64()))})
    return whiten


def whitened(vectors: DataFrame, id_col: str, vector_col: str, components: int = 8,
             weigh_copies: bool = True, steps: int = 1024, shift: int = 100_000) -> DataFrame:
    """Whitened coordinates of every usable vector, one row per component.

    Rows whose vector is null, empty or holds nulls or non-finite entries are
    left out; the others must have one length.  Repeated ids keep all their
    rows.  Returns ``id_col``, ``component`` (from 1, by falling variance),
    ``n`` (weight of the fit list), ``deviation`` (decimal: the vector's squared
    distance from the mean, times n squared, exact), ``whitened`` (0 along
    directions without variance), ``explained`` (share of the total variance)
    and ``identity_error`` (how far the covariance of all whitened vectors is
    from the identity, over directions with variance).  With
    ``weigh_copies=False`` each distinct vector counts once in the fit.
    """
    rows = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), on_grid(F.col(vector_col), steps, shift).alias("x"))
    weight = F.count("*") if weigh_copies else F.lit(1).cast("long")
    distinct = saved(rows.groupBy("x").agg(weight.alias("weight")))
    model = fit(distinct)
    if model is None:
        return rows.selectExpr(
            f"id AS `{id_col}`", "1 AS component", "0L AS n", "CAST(0 AS DECIMAL(38,0)) AS deviation",
            "0D AS whitened", "0D AS explained", "0D AS identity_error")
    components = min(components, len(model.sums))
    results = saved(distinct.mapInArrow(
        _whitened(model, components), "x array<long>, weight long, deviation string, whitened array<double>"))

    spread = results.select("whitened", "weight")
    centre = results.agg(*(F.sum(F.col("whitened")[k] * F.col("weight")) / model.rows
                           for k in range(components))).first()
    varied = model.variances[:components] > NO_VARIANCE * max(model.variances[0], 1e-300)
    error = np.abs(covariance(spread, np.array(centre), model.rows) - np.diag(varied.astype(float))).max()

    shares = F.array(*map(F.lit, model.explained[:components].tolist()))
    return (rows.join(results, "x")
            .select(F.col("id").alias(id_col), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                    F.posexplode("whitened").alias("place", "whitened"))
            .select(id_col, (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
                    F.lit(float(error)).alias("identity_error")))
