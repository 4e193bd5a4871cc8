"""Files of token ids: texts encoded in id order, packed into 64-bit words, and read back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm import simple8b
from matchlake.llm.arrow_text import map_batches, slices, text_array
from matchlake.llm.bpe import word_cache


def write_token_files(df: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids below ``path`` in ascending ``id_col`` order.

    Each row of the written Parquet files is one segment: the documents' ids and token
    counts, and their tokens in Simple-8b words with the first word of every block.
    ``part`` and ``segment`` number the segments in document order.  A null text counts
    as empty and yields the end id alone; null ids come first; repeated rows are all kept.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part, segment = word_cache(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, text_col):
                ids, lengths = cache.encode(text_array(rows, text_col))
                ends = np.cumsum(lengths)
                words, offsets, escapes = simple8b.encode(np.insert(ids, ends, end_id))
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                arrays = [
                    pa.array([part], pa.int32()),
                    pa.array([segment], pa.int32()),
                    pa.array([len(ids) + len(lengths)], pa.int64()),
                    one(rows.column(id_col)),
                    one(pa.array(lengths + 1)),
                    pa.array([words.astype("<u8").tobytes()]),
                    pa.array([offsets.astype("<u4").tobytes()]),
                    pa.array([escapes.astype("<u8").tobytes()]),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=["part", "segment", "n_ids", "doc_ids", "lengths", "words", "offsets", "escapes"])
                segment += 1

    rows = df.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    schema = f"part int, segment int, n_ids bigint, doc_ids array<{kind}>, lengths array<bigint>, words binary, offsets binary, escapes binary"
    ordered = rows.repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
    map_batches(ordered, encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files below ``path``.

    Columns: ``id_col``, start (ids of all documents before it), n_tokens, and ids as
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    parts = parts.select("part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("before_part"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    starts = files.select("part", "segment", inside.alias("before_segment")).join(parts, "part")
    starts = starts.select("part", "segment", (F.col("before_part") + F.col("before_segment")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                packed = {k: np.frombuffer(row[k].as_py(), t) for k, t in (("words", "<u8"), ("offsets", "<u4"), ("escapes", "<u8"))}
                ids = simple8b.decode(packed["words"], packed["offsets"].astype(np.int64), packed["escapes"], row["n_ids"].as_py())
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                data = pa.py_buffer(ids.astype("<u4").tobytes())
                edges = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32).tobytes())
                tokens = pa.Array.from_buffers(pa.binary(), len(ends), [None, edges, data])
                arrays = [row["doc_ids"].values, pa.array(row["first"].as_py() + ends - lengths), pa.array(lengths), tokens]
                yield pa.RecordBatch.from_arrays(arrays, names=[id_col, "start", "n_tokens", "ids"])

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    return map_batches(files.join(starts, ["part", "segment"]), decode, f"`{id_col}` {kind}, start bigint, n_tokens bigint, ids binary")
