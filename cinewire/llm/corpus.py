"""Readers and small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cinewire.session import ensure_checkpoint_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``, as stored."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder; later reads start there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def byte_views(texts: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each text, without copying; a null text is empty."""
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return [raw[a:b] for a, b in zip(ends[:-1], ends[1:])]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column of that name."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
