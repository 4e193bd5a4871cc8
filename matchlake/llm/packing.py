"""Packing token sequences of varied length into as few fixed-size sequences as possible.

Only lengths matter for the packing, so it is solved on the counts per length, a table no
longer than the sequence size whatever the number of documents.  Sets that provably belong
to some best packing are fixed first: a piece that nothing else fits beside, two pieces that
fill a sequence exactly, and the largest partner where only one more piece can fit.  The rest
goes by best fit, longest first.  Rows then find their place by their rank within their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from matchlake.llm.arrow_text import map_batches, slices, text_array
from matchlake.llm.bpe import word_cache

ROWS_PER_BUCKET = 50_000


def token_pieces(df: DataFrame, tokenizer: str, end_id: int, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and cut what is longer than ``size`` into pieces of ``size``.

    Columns: ``id_col``, piece (from 0), start (the document's ids before it), length, and ids
    as little-endian unsigned 32-bit integers.  The first piece takes what is left over, the
    others are full.  A null text counts as empty and yields the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(tokenizer)
        for batch in batches:
            for rows in slices(batch, text_col):
                ids, lengths = cache.encode(text_array(rows, text_col))
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
                pieces = -(-lengths // size)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = lengths - (pieces - 1) * size
                start = np.where(piece > 0, first[row] + (piece - 1) * size, 0)
                length = np.where(piece > 0, size, first[row])
                edges = pa.py_buffer(np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32).tobytes())
                data = pa.Array.from_buffers(pa.binary(), len(row), [None, edges, pa.py_buffer(ids.astype("<u4").tobytes())])
                arrays = [rows.column(id_col).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), data]
                yield pa.RecordBatch.from_arrays(arrays, names=[id_col, "piece", "start", "length", "ids"])

    rows = df.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return map_batches(rows, cut, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids binary")


class Packing:
    """Places for ``counts[length]`` pieces of each length in sequences of ``size``.

    ``runs`` holds (length, first rank, pieces, first sequence, pieces per sequence, offset):
    pieces of one length, in rank order, fill consecutive sequences from that offset on.
    """

    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.sequences, self.runs = size, 0, []
        self.left = {length: n for length, n in counts.items() if n}
        self.rank = dict.fromkeys(self.left, 0)
        self.lengths = sorted(self.left)
        self.fixed = self.reduce()
        self.best_fit()

    def put(self, length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append((length, self.rank[length], pieces, sequence, each, offset))
        self.rank[length] += pieces
        self.left[length] -= pieces
        if not self.left[length]:
            self.lengths.remove(length)

    def two_smallest(self) -> int:
        """The length of the two shortest pieces together."""
        smallest = self.lengths[0]
        return 2 * smallest if self.left[smallest] > 1 else smallest + (self.lengths + [self.size])[1]

    def reduce(self) -> int:
        """Fix the sets that dominate all others; return how many sequences they fill."""
        again = True
        while again:
            again = False
            for length in self.lengths[::-1]:
                while self.left.get(length):
                    room, n = self.size - length, self.left[length]
                    fitting = bisect_left(self.lengths, room + 1)
                    partner = self.lengths[fitting - 1] if fitting else None
                    if partner == length and n == 1:
                        partner = self.lengths[fitting - 2] if fitting > 1 else None
                    if partner is None:
                        self.put(length, n, self.sequences, 1, 0)
                        self.sequences += n
                    elif partner == room or self.two_smallest() > room:
                        if partner == length:
                            pairs = n // 2
                            self.put(length, 2 * pairs, self.sequences, 2, 0)
                        else:
                            pairs = min(n, self.left[partner])
                            self.put(length, pairs, self.sequences, 1, 0)
                            self.put(partner, pairs, self.sequences, 1, length)
                        self.sequences += pairs
                    else:
                        break
                    again = True
        return self.sequences

    def best_fit(self) -> None:
        """Place the rest longest first, each piece where it leaves least room."""
        open_rooms: list[int] = []
        groups: dict[int, list[tuple[int, int]]] = {}

        def opened(room: int, first: int, n: int) -> None:
            if room and n:
                if room not in groups:
                    insort(open_rooms, room)
                groups.setdefault(room, []).append((first, n))

        for length in self.lengths[::-1]:
            while self.left[length]:
                n, i = self.left[length], bisect_left(open_rooms, length)
                if i < len(open_rooms):
                    room = open_rooms[i]
                    first, free = groups[room].pop()
                    if not groups[room]:
                        del groups[room], open_rooms[i]
                else:
                    room, first, free = self.size, self.sequences, -(-n // (self.size // length))
                    self.sequences += free
                each = room // length
                full = min(free, n // each)
                if full:
                    self.put(length, full * each, first, each, self.size - room)
                    opened(room - each * length, first, full)
                    first, free = first + full, free - full
                elif free:
                    self.put(length, n, first, n, self.size - room)
                    opened(room - n * length, first, 1)
                    first, free = first + 1, free - 1
                opened(room, first, free)


def pack(df: DataFrame, size: int, keys: list[str], length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``df``, whose pieces are 1 to ``size`` long.

    ``keys`` order rows of equal length; rows that tie in all of them may swap places.
    ``df`` is read several times, so pass a stored table.  An empty table gives no rows.
    """
    buckets = max(1, df.count() // ROWS_PER_BUCKET)
    # A common length may hold most rows: rank them in hashed buckets and add up the buckets before.
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    counts = rows.groupBy(F.col(length_col).alias("_length"), "_bucket").agg(F.count("*").alias("_n"))
    totals = {r["_length"]: r["n"] for r in counts.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}
    packing = Packing(totals, size)
    before = F.sum("_n").over(Window.partitionBy("_length").orderBy("_bucket")) - F.col("_n")
    offsets = counts.select(F.col("_length").alias(length_col), "_bucket", before.alias("_before"))
    in_bucket = Window.partitionBy(length_col, "_bucket").orderBy(*keys)
    ranked = rows.join(offsets, [length_col, "_bucket"]).withColumn("_rank", F.col("_before") + F.row_number().over(in_bucket) - 1)

    table = np.array(sorted(packing.runs) or np.zeros((0, 6)), np.int64)
    spread, columns = 1 << 44, df.columns
    firsts = table[:, 0] * spread + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in (length_col, "_rank"))
            run = table[np.searchsorted(firsts, length * spread + rank, side="right") - 1]
            nth = rank - run[:, 1]
            sequence = run[:, 3] + nth // run[:, 4]
            offset = run[:, 5] + nth % run[:, 4] * length
            arrays = [batch.column(c) for c in columns] + [pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, "sequence_id", "offset"])

    schema = StructType([*df.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return map_batches(ranked.select(*columns, "_rank"), place, schema)
