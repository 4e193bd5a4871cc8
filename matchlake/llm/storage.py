"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from matchlake.session import ensure_checkpoint_dir, remove_own_folder

# The folders written in each open block of temporary_tables, innermost last.
WRITTEN: ContextVar[tuple[list[str], ...]] = ContextVar("written", default=())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``store`` writes in this block when it ends, but for those marked ``keep``.

    A kept table belongs to the block around this one, if there is any.
    """
    outer, own = WRITTEN.get(), []
    token = WRITTEN.set((*outer, own))
    try:
        yield
    finally:
        WRITTEN.reset(token)
        for path in own:
            remove_own_folder(spark, path)


def store(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and return the stored table.

    This cuts the lineage: work after it survives a lost executor without
    repeating the work before it, and every reader sees the same rows.  Spark drops the
    shuffle files behind it only when the driver collects garbage, so that is asked for here.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    blocks = WRITTEN.get()[:-1] if keep else WRITTEN.get()
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)
