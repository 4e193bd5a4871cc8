"""Exact nearest vectors by inner product, in tiles."""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.arrow_text import ship_package

# Every block of candidates is copied once for each block of queries, so those are large.
QUERY_BYTES = 1 << 26
CANDIDATE_ROWS = 8192
TILE_ROWS = 4096
TILE_COLUMNS = 1024


def best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each row, ties to the smaller id."""
    order = np.lexsort([ids, -scores, rows])
    ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    return order[ranks < k]


def matrix(table: pa.Table, name: str) -> np.ndarray:
    values = table.column(name).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def product(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Inner products as 64-bit integers; doubles do the work while they are exact."""
    size = lambda m: max(float(m.max(initial=0)), -float(m.min(initial=0)))
    if size(queries) * size(tile) * queries.shape[1] < 2**53:
        return (queries.astype(np.float64) @ tile.astype(np.float64).T).astype(np.int64)
    return queries.astype(np.int64) @ tile.astype(np.int64).T


def best_of_block(q: np.ndarray, q_ids: np.ndarray, c: np.ndarray, c_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query ids, candidate ids and scores of the ``k`` best candidates of each query, itself excluded."""
    rows, scores, ids = (np.zeros(0, np.int64) for _ in range(3))
    for start in range(0, len(c), TILE_COLUMNS):
        tile_ids = c_ids[start : start + TILE_COLUMNS]
        found = product(q, c[start : start + TILE_COLUMNS])
        own = q_ids[:, None] == tile_ids
        found[own] = np.iinfo(np.int64).min
        least = np.partition(found, -min(k, len(tile_ids)), axis=1)[:, [-min(k, len(tile_ids))]]
        i, j = np.nonzero((found >= least) & ~own)
        rows, scores, ids = np.concatenate([rows, i]), np.concatenate([scores, found[i, j]]), np.concatenate([ids, tile_ids[j]])
        keep = best(rows, scores, ids, k)
        rows, scores, ids = rows[keep], scores[keep], ids[keep]
    return q_ids[rows], ids, scores


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables hold ``id_col`` and ``vector_col`` (array<bigint>, without nulls inside).
    Columns: query_id, rank (from 1), ``id_col`` and score; ties go to the smaller id.  A
    query is not its own neighbour, and only vectors of equal length are compared.  Null
    vectors and null ids take no part.  A query id counts once, with its greatest vector.

    Blocks of queries meet blocks of candidates; each meeting multiplies tile by tile and
    keeps ``k`` per query, and those short lists are merged on the way to the final ones.
    Without queries or candidates there are no rows.
    """
    usable = lambda df: df.select(id_col, vector_col).where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
    queries = usable(queries).groupBy(id_col).agg(F.max(vector_col).alias(vector_col))
    candidates = usable(candidates)
    facts = [F.count("*").alias("rows"), F.sum(F.size(vector_col)).alias("numbers"), F.min(F.array_min(vector_col)).alias("least"), F.max(F.array_max(vector_col)).alias("greatest")]
    asked, offered = queries.agg(*facts).first(), candidates.agg(*facts).first()
    # Numbers travel in the narrowest type that holds all of them.
    bits = max((v if v >= 0 else ~v).bit_length() for v in (asked.least or 0, asked.greatest or 0, offered.least or 0, offered.greatest or 0))
    kind, width = ("smallint", 2) if bits < 16 else ("int", 4) if bits < 32 else ("bigint", 8)
    query_blocks = max(1, -(-(asked.numbers or 0) * width // QUERY_BYTES))
    candidate_blocks = max(1, -(-offered.rows // CANDIDATE_ROWS))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        row = F.pmod(F.xxhash64(id_col, vector_col), F.lit(n)).cast("int").alias(own)
        copies = F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)
        return df.select(id_col, F.col(vector_col).cast(f"array<{kind}>").alias(vector_col), F.size(vector_col).alias("_size"), row, copies)

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", id_col, "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        q, c = matrix(left, vector_col), matrix(right, vector_col)
        q_ids, c_ids = left.column(id_col).to_numpy(), right.column(id_col).to_numpy()
        tiles = [best_of_block(q[i : i + TILE_ROWS], q_ids[i : i + TILE_ROWS], c, c_ids, k) for i in range(0, len(q), TILE_ROWS)]
        return pa.table([pa.array(np.concatenate(column)) for column in zip(*tiles)], names=names)

    ship_package(queries.sparkSession)
    keys = ["_size", "_q", "_c"]
    left = dealt(queries, "_q", query_blocks, "_c", candidate_blocks).groupBy(*keys)
    right = dealt(candidates, "_c", candidate_blocks, "_q", query_blocks).groupBy(*keys)
    lists = left.cogroup(right).applyInArrow(meet, f"query_id bigint, `{id_col}` bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
