"""Helpers for functions that read text columns in Arrow batches."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
SHIPPED: set[str] = set()


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of whole rows holding about ``limit`` bytes of ``column``.

    A longer text forms a run of its own, so memory follows the longest text
    and not the number of rows in a batch.
    """
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def raw_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of ``column`` as UTF-8 bytes; null counts as empty."""
    return pc.fill_null(batch.column(column).cast(pa.large_binary()), b"").to_pylist()


def text_array(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The texts of ``column`` as strings; null counts as empty."""
    return pc.fill_null(batch.column(column), "")


def ship_package(spark: SparkSession) -> None:
    """Give this package to the session's Python workers, once for each application."""
    context = spark.sparkContext
    if context.applicationId not in SHIPPED:
        SHIPPED.add(context.applicationId)
        root = Path(__file__).resolve().parents[2]
        context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/matchlake", "zip", root, "matchlake"))


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
