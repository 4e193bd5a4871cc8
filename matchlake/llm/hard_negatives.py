"""Hard negatives: rows of another label that score almost as high as a positive.

Inner products of whole numbers come from tables.  For eight dimensions of an anchor a table
holds the sum of every subset, and a candidate is kept as bit planes: one byte tells which of
eight dimensions have a certain bit set.  So a score is a sum of looked-up subset sums, doubled
from plane to plane, and is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.arrow_text import map_batches, ship_package
from matchlake.llm.storage import store
from matchlake.llm.vector_search import best, matrix

ANCHOR_ROWS = 32_768
CANDIDATE_ROWS = 65_536
# Anchors and candidates scored at once.
TABLE_ANCHORS = 1024
TILE_ROWS = 1024


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, the anchors' sums over the dimensions whose bit is set."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((8 * groups, len(anchors)), np.int64)
    padded[: anchors.shape[1]] = anchors.T
    sums = np.zeros((groups, 256, len(anchors)), np.int64)
    for group in range(groups):
        for bit in range(8):
            sums[group, 1 << bit : 2 << bit] = sums[group, : 1 << bit] + padded[8 * group + bit]
    small = np.abs(padded).sum(axis=0).max(initial=0) < 2**31
    return sums.astype(np.int32) if small else sums


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """The two's complement bits of whole numbers as bytes: rows, planes from the sign down, groups of eight dimensions."""
    bits = (vectors[:, None, :] >> np.arange(planes - 1, -1, -1)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of candidates (rows, as bit planes) and anchors (columns, as subset sums)."""
    total = np.zeros((len(planes), sums.shape[2]), np.int64)
    for plane in range(planes.shape[1]):
        part = sums[0].take(planes[:, plane, 0], axis=0)
        for group in range(1, len(sums)):
            part += sums[group].take(planes[:, plane, group], axis=0)
        # The highest plane holds the sign and counts below zero.
        total = 2 * total + part if plane else -part.astype(np.int64)
    return total


def packed(rows: DataFrame, planes: int) -> DataFrame:
    """``rows`` (id, label, size, vector) with the vectors as ``planes`` bit planes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            out = [b""] * len(sizes)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                table = pa.Table.from_batches([batch.take(pa.array(own))])
                for at, bits in zip(own.tolist(), bit_planes(matrix(table, "vector"), planes)):
                    out[at] = bits.tobytes()
            arrays = [*(batch.column(c) for c in ("id", "label", "size")), pa.array(out, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "label", "size", "planes"])

    return map_batches(rows, pack, f"id bigint, label {rows.schema['label'].dataType.simpleString()}, size int, planes binary")


def hard_negatives(anchors: DataFrame, candidates: DataFrame, positives: int, negatives: int, least_percent: int, id_col: str = "vec_id", vector_col: str = "vector", label_col: str = "label") -> DataFrame:
    """The best rows of other labels for each anchor and each of its ``positives`` best rows of the same label.

    Both tables hold ``id_col``, ``vector_col`` (array<bigint>, without nulls inside) and
    ``label_col``.  A negative's score is at most the positive's and at least ``least_percent``
    of it.  Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; higher scores come first, ties by smaller id.  An anchor is not its own
    positive, only vectors of equal length are compared, and rows with a null take no part.  A
    repeated anchor id counts once, with its greatest vector; repeated candidates all count.
    An empty table gives no rows.
    """
    names = {"id": id_col, "label": label_col, "vector": vector_col}
    usable = lambda df: df.select(*(F.col(f"`{c}`").alias(n) for n, c in names.items())).dropna().withColumn("size", F.size("vector"))
    anchors = usable(anchors).groupBy("id").agg(F.max(F.struct("vector", "label", "size")).alias("row")).select("id", "row.*")
    candidates = usable(candidates)
    extent = candidates.agg(F.count("*"), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    planes = max((extent[1] or 0).bit_length(), (extent[2] or 0).bit_length()) + 1
    rows = store(packed(candidates, planes), "bit-planes")
    anchor_blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))
    candidate_blocks = max(1, -(-extent[0] // CANDIDATE_ROWS))

    def meetings(anchors: DataFrame, keys: list[str]):
        """Every block of anchors beside every block of candidates with equal ``keys``."""
        block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
        each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = anchors.withColumn("a", block(anchor_blocks)).withColumn("c", each(candidate_blocks))
        right = rows.withColumn("c", block(candidate_blocks)).withColumn("a", each(anchor_blocks))
        return left.groupBy(*keys, "a", "c").cogroup(right.groupBy(*keys, "a", "c"))

    def tiles(left: pa.Table, right: pa.Table) -> Iterator[tuple[int, int, np.ndarray]]:
        """First anchor, first candidate and the scores of each tile, anchors as columns."""
        vectors = matrix(left, "vector")
        groups = -(-vectors.shape[1] // 8)
        held = right.column("planes").combine_chunks()
        bits = np.frombuffer(held.buffers()[2], np.uint8)[: len(held) * planes * groups].reshape(-1, planes, groups)
        for a in range(0, len(vectors), TABLE_ANCHORS):
            sums = subset_sums(vectors[a : a + TABLE_ANCHORS])
            for c in range(0, len(bits), TILE_ROWS):
                yield a, c, scores(sums, bits[c : c + TILE_ROWS])

    def gather(found: Iterator[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
        """The ``k`` best of each row over all parts of (row, score, id)."""
        held = tuple(np.zeros(0, np.int64) for _ in range(3))
        for part in found:
            row, score, id_ = (np.concatenate(both) for both in zip(held, part))
            keep = best(row, score, id_, k)
            held = row[keep], score[keep], id_[keep]
        return held

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        anchor, other = left.column("id").to_numpy(), right.column("id").to_numpy()

        def found() -> Iterator[tuple[np.ndarray, ...]]:
            for a, c, score in tiles(left, right) if len(anchor) and len(other) else ():
                ids = other[c : c + TILE_ROWS]
                allowed = ids[:, None] != anchor[a : a + TABLE_ANCHORS]
                score[~allowed] = np.iinfo(np.int64).min
                most = min(positives, len(ids))
                i, j = np.nonzero(allowed & (score >= np.partition(score, -most, axis=0)[-most]))
                yield j + a, score[i, j], ids[i]

        row, score, id_ = gather(found(), positives)
        return pa.table({"anchor_id": anchor[row], "other_id": id_, "score": score})

    def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    ship_package(anchors.sparkSession)
    found = meetings(anchors, ["size", "label"]).applyInArrow(same_label, "anchor_id bigint, other_id bigint, score bigint")
    best_ones = F.sort_array(F.collect_list(F.struct("rank", F.col("other_id").alias("positive_id"), "score"))).alias("positives")
    pairs = store(ranked(found, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id")).agg(best_ones), "positives")

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        anchor, other = left.column("id").to_numpy(), right.column("id").to_numpy()
        labels = pa.chunked_array([*left.column("label").chunks, *right.column("label").chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
        own_label, other_label = labels[: len(anchor)], labels[len(anchor) :]
        lists = left.column("positives").combine_chunks()
        place = np.arange(len(lists.flatten())) - np.repeat(np.cumsum(lists.value_lengths()) - lists.value_lengths(), lists.value_lengths())
        row = np.repeat(np.arange(len(anchor)), lists.value_lengths())
        _, positive, top = (x.to_numpy() for x in lists.flatten().flatten())
        # Positive number p of every anchor; anchors with fewer hold a range that nothing meets.
        highest, lowest = np.full((positives, len(anchor)), -1), np.full((positives, len(anchor)), 0)
        highest[place, row], lowest[place, row] = top, -((-least_percent * top) // 100)
        ids = np.zeros((positives, len(anchor)), np.int64)
        ids[place, row] = positive

        def found() -> Iterator[tuple[np.ndarray, ...]]:
            for a, c, score in tiles(left, right) if len(anchor) and len(other) else ():
                span = slice(a, a + score.shape[1])
                differs = other_label[c : c + TILE_ROWS][:, None] != own_label[span]
                i, j = np.nonzero(differs & (score >= lowest[:, span].min(axis=0)) & (score <= highest[:, span].max(axis=0)))
                reached = score[i, j]
                for p in range(positives):
                    near = (reached <= highest[p, j + a]) & (reached >= lowest[p, j + a])
                    yield (j[near] + a) * positives + p, reached[near], other[c + i[near]]

        row, score, id_ = gather(found(), negatives)
        at, p = row // positives, row % positives
        return pa.table({"anchor_id": anchor[at], "positive_id": ids[p, at], "positive_place": p, "positive_score": highest[p, at], "other_id": id_, "score": score})

    schema = "anchor_id bigint, positive_id bigint, positive_place bigint, positive_score bigint, other_id bigint, score bigint"
    found = meetings(anchors.join(pairs, "id"), ["size"]).applyInArrow(other_labels, schema)
    return ranked(found, ["anchor_id", "positive_place", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
