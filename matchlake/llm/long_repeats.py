"""Removing long passages that also occur earlier in the corpus, byte for byte.

Every ``length``-byte string has an anchor: the 32-byte piece inside it whose hash is least.
Equal strings have equal anchors at equal places, so strings are compared only where their
anchors occur more than once.  The strings around one occurrence of an anchor form a segment;
equal segments are found by their hash, and different segments of one anchor go into a
run-length index that finds the strings they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.arrow_text import map_batches, raw_texts, slices
from matchlake.llm.repetition import LETTERS, StretchHashes
from matchlake.llm.run_index import RunIndex
from matchlake.llm.storage import store

GRAM = 32
SLICE = 1 << 21
INDEX_BYTES = 1 << 20
# Different segments of one anchor that one index takes: about 200 MB while it is built.
CROWDED = 20_000
FEW_ROWS = 100_000
LAST = (1 << 63) - 1


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text, start and number of strings of every segment, with the hashes of its anchor and of all its bytes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64))
    hashes = StretchHashes(LETTERS[data])
    grams = hashes.of(slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1))
    # The upper half orders pieces, the lower half is the place: of equal pieces, the first counts.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    reach, width = 1, length - GRAM + 1
    while reach < width:
        step = min(reach, width - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    inside = text[:n] == text[length - 1 :]
    new = np.diff(anchor, prepend=-1) != 0
    new[1:] |= inside[1:] != inside[:-1]
    new |= np.diff(text[:n], prepend=-1) != 0
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, n))
    starts, sizes = starts[inside[starts]], sizes[inside[starts]]
    whole = hashes.of(starts, starts + sizes + length - 1)
    begins = np.concatenate([[0], ends])[text[starts]]
    return text[starts], starts - begins, sizes, grams[anchor[starts]].view(np.int64), whole.view(np.int64)


def numbered(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns doc, copy, text and row: ``copy`` tells rows apart that share an id but not the text.

    ``row`` holds the other columns.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in df.columns if c not in (id_col, text_col)))
    others = others if len(df.columns) > 2 else F.lit(None).cast("boolean")
    rows = df.select(F.coalesce(id_col, F.lit(LAST)).cast("bigint").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"), others.alias("row"))
    shared = rows.groupBy("doc").agg(F.count("*").alias("n")).where("n > 1").select("doc")
    shared = store(shared, "shared-ids")
    few = shared.count() <= FEW_ROWS
    texts = rows.join(F.broadcast(shared) if few else shared, "doc").select("doc", F.xxhash64("text").alias("hash")).distinct()
    copies = store(texts.withColumn("copy", F.row_number().over(Window.partitionBy("doc").orderBy("hash")) - 1), "copies")
    known = F.broadcast(copies) if copies.count() <= FEW_ROWS else copies
    joined = rows.withColumn("hash", F.xxhash64("text")).join(known, ["doc", "hash"], "left")
    return joined.select("doc", F.coalesce("copy", F.lit(0)).alias("copy"), "text", "row")


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """Where strings start that also start earlier: doc, copy, first and last start of each stretch."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                text, *found = segments(raw_texts(part, "text"), length)
                arrays = [*(part.column(c).take(pa.array(text)) for c in ("doc", "copy")), *map(pa.array, found)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc", "copy", "start", "size", "anchor", "whole"])

    docs = docs.drop("row")
    found = map_batches(docs, anchors, "doc bigint, copy int, start bigint, size bigint, anchor bigint, whole bigint")
    common = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    repeated = store(found.join(common, "anchor"), "repeated-segments")

    # The first of equal segments stands for all of them; each later one is repeated as a whole.
    place = F.struct("doc", "copy", "start")
    firsts = repeated.groupBy("anchor", "whole").agg(F.min(place).alias("place"), F.first("size").alias("size"), F.count("*").alias("n"))
    firsts = store(firsts, "first-segments")
    later = repeated.join(firsts.where("n > 1").select("anchor", "whole", "place"), ["anchor", "whole"]).where(place != F.col("place"))
    later = later.select("doc", "copy", F.col("start").alias("first"), (F.col("start") + F.col("size") - 1).alias("last"))

    # Only the texts of different segments that share an anchor have to be compared.
    varied = firsts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    asked = F.collect_list(F.struct("place.start", "size", "anchor", "kinds")).alias("asked")
    wanted = firsts.join(varied, "anchor").groupBy("place.doc", "place.copy").agg(asked)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                texts, asked = raw_texts(part, "text"), part.column("asked")
                row = np.repeat(np.arange(len(texts)), asked.value_lengths().to_numpy())
                start, size, anchor, kinds = asked.flatten().flatten()
                pieces = [texts[t][s : s + n + length - 1] for t, s, n in zip(row.tolist(), start.to_pylist(), size.to_pylist())]
                arrays = [*(part.column(c).take(pa.array(row)) for c in ("doc", "copy")), start, anchor, kinds, pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc", "copy", "start", "anchor", "kinds", "piece"])

    schema = "doc bigint, copy int, start bigint, anchor bigint, kinds bigint, piece binary"
    distinct = store(map_batches(docs.join(wanted, ["doc", "copy"]), cut, schema), "distinct-segments")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked(table: pa.Table) -> pa.RecordBatch:
            # A row given twice yields its segments twice, side by side.
            places = np.stack([table.column(c).to_numpy() for c in ("anchor", "doc", "copy", "start")])
            table = table.filter(pa.array((np.diff(places, prepend=places[:, :1] - 1) != 0).any(axis=0)))
            repeats = RunIndex(table.column("piece").to_pylist(), length).repeats()
            row = np.repeat(np.arange(len(repeats)), [len(r) for r in repeats])
            at = np.concatenate(repeats) if repeats else np.zeros(0, np.int64)
            opens = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
            closes = np.append(opens[1:], len(at)) - 1 if len(at) else opens
            own = table.take(pa.array(row[opens])).combine_chunks()
            start = own.column("start").to_numpy()
            arrays = [own.column("doc").combine_chunks(), own.column("copy").combine_chunks(), pa.array(start + at[opens]), pa.array(start + at[closes])]
            return pa.RecordBatch.from_arrays(arrays, names=["doc", "copy", "first", "last"])

        # Rows come sorted by anchor; an index takes whole anchors, as many as fit.
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, "piece", INDEX_BYTES):
                held.append(part)
                size += part.nbytes
                if size < INDEX_BYTES:
                    continue
                table = pa.Table.from_batches(held).combine_chunks()
                anchor = table.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))
                if cut:
                    yield marked(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
                    size = sum(b.nbytes for b in held)
        if held:
            yield marked(pa.Table.from_batches(held))

    usual = distinct.where(F.col("kinds") <= CROWDED).repartition("anchor").sortWithinPartitions("anchor", "doc", "copy", "start")
    shared = map_batches(usual, index, "doc bigint, copy int, first bigint, last bigint")
    return later.union(shared).union(crowded_starts(distinct.where(F.col("kinds") > CROWDED), length))


def crowded_starts(pieces: DataFrame, length: int) -> DataFrame:
    """The repeated starts among segments of anchors with very many different segments.

    One task could not hold such an anchor.  Its strings are told apart by their own hash
    instead, which spreads them and lets equal ones combine before they travel.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "piece", SLICE):
                texts = raw_texts(part, "piece")
                sizes = np.array([len(t) - length + 1 for t in texts])
                row = np.repeat(np.arange(len(texts)), sizes)
                at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                begins = np.cumsum([0, *map(len, texts)])[row] + at
                hashes = StretchHashes(LETTERS[np.frombuffer(b"".join(texts), np.uint8)]).of(begins, begins + length)
                arrays = [part.column(c).take(pa.array(row)) for c in ("doc", "copy")]
                arrays += [pa.array(part.column("start").to_numpy()[row] + at), pa.array(hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc", "copy", "at", "string"])

    rows = map_batches(pieces, strings, "doc bigint, copy int, at bigint, string bigint")
    place = F.struct("doc", "copy", "at")
    firsts = rows.groupBy("string").agg(F.min(place).alias("place"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(firsts, "string").where(place != F.col("place")).select("doc", "copy", F.col("at").alias("first"), F.col("at").alias("last"))


def remove_long_repeats(df: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, n_bytes, n_removed, spans and kept (the bytes left).

    A byte goes if a ``length``-byte string that covers it also starts earlier: in a document
    with a smaller id, or further up in the same one.  ``spans`` lists the removed stretches
    as start and end.  A null text counts as empty.  Rows with a null id come last, rows that
    share an id are ordered by a hash of their text, and rows that repeat both id and text
    count as one document.  An empty table gives no rows.
    """
    done = cut_spans(numbered(df.select(id_col, text_col), id_col, text_col), length)
    return done.select(F.when(F.col("doc") != LAST, F.col("doc")).alias(id_col), "n_bytes", "n_removed", "spans", "kept")


def without_long_repeats(df: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with the passages that ``remove_long_repeats`` names cut out of its texts.

    A character that loses some of its bytes goes whole.  All rows and other columns stay,
    and null texts become empty.
    """
    done = cut_spans(numbered(df, id_col, text_col), length)
    own = {id_col: F.when(F.col("doc") != LAST, F.col("doc")), text_col: F.col("text")}
    return done.select(*((own[c] if c in own else F.col("row").getField(c)).alias(c) for c in df.columns))


def cut_spans(docs: DataFrame, length: int) -> DataFrame:
    """The numbered ``docs`` with n_bytes, n_removed, spans, kept, and text as what is left of it."""
    stretch = F.struct("first", "last")
    marks = repeated_starts(docs, length).groupBy("doc", "copy").agg(F.collect_set(stretch).alias("marks"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                out = []
                for text, marks in zip(raw_texts(part, "text"), part.column("marks").to_pylist()):
                    spans, kept, at = [], [], 0
                    for first, last in sorted((m["first"], m["last"]) for m in marks or ()):
                        if spans and first <= spans[-1]["end"]:
                            spans[-1]["end"] = max(spans[-1]["end"], last + length)
                        else:
                            spans.append({"start": first, "end": last + length})
                    for span in spans:
                        kept.append(text[at : span["start"]])
                        at = span["end"]
                    kept.append(text[at:])
                    left = b"".join(kept)
                    out.append((len(text), len(text) - len(left), spans, left, b"".join(k.decode(errors="ignore").encode() for k in kept)))
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary(), pa.string()]
                arrays = [part.column("doc"), part.column("row"), *(pa.array(v, t) for v, t in zip(zip(*out), kinds))]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc", "row", "n_bytes", "n_removed", "spans", "kept", "text"])

    joined = docs.join(marks, ["doc", "copy"], "left")
    spans = "array<struct<start:bigint,end:bigint>>"
    schema = f"doc bigint, row {docs.schema['row'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, spans {spans}, kept binary, text string"
    return map_batches(joined, remove, schema)
