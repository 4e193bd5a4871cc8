"""A keyed table kept as a changelog of micro-batch updates.

A stateful streaming aggregate in ``update`` mode emits, per micro-batch, the
new value of every key that changed.  ``foreachBatch`` writes those rows to a
folder partitioned by batch id, overwriting only that batch's partition, so a
batch replayed after a failure replaces its own earlier attempt instead of
adding to it.  Readers see the table as the newest row of every key.  The
streaming state store and its checkpoint carry the exact per-key state across
batches and restarts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from matchlake.session import ensure_checkpoint_dir, path_exists

BATCH_COLUMN = "batchId"


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending one batch's updated rows under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )

    return write


def read_table_stream(spark: SparkSession, folder: str, table: str, schema: StructType) -> DataFrame:
    """Table ``table`` of ``folder`` as a stream, stored as one file or as a folder of part files.

    ``table`` can be a pattern such as ``match_feed_*`` where several files make up the table.
    """
    # Streams take a plain path for a folder; a pattern may also name one file.
    pattern = f"{folder.rstrip('/')}/{table}.{{parquet}}"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 64).parquet(pattern)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """The table as of the newest batch: per key, the row of the highest batch id.

    With ``schema``, a table that no batch has written yet is empty.
    """
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())]))
    df = reader.parquet(path)
    value_cols = [c for c in df.columns if c not in set(keys) and c != BATCH_COLUMN]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH_COLUMN)).alias("__v"))
    return latest.select(*keys, *[F.col("__v").getField(c).alias(c) for c in value_cols])


def run_to_changelog(
    stream: DataFrame, path: str, checkpoint: str, output_mode: str = "update", once: bool = True
):
    """Start ``stream`` into a changelog at ``path``; with ``once``, process what is there and stop."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(changelog_writer(path))
        .option("checkpointLocation", checkpoint)
    )
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for ``name`` under the cluster's shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), "matchlake", f"{name}-{uuid.uuid4().hex[:12]}")
