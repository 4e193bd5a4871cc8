"""Nearest vectors by cosine through pruned neighbour graphs, one for each shard of the vectors.

A vector enters a graph by a greedy search for its neighbours.  Of those it meets it keeps a
diverse few: a candidate is pruned if a kept neighbour is much nearer to it than the new vector
is.  Queries walk every shard's graph with a beam, and their short lists are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.arrow_text import ship_package
from matchlake.llm.storage import store
from matchlake.llm.vector_search import best, matrix

# Vectors of one graph, and the widths of the beams that build and search.
SHARD_VECTORS = 16_000
BUILD_BEAM = 60
SEARCH_BEAM = 160
# Links that pruning leaves a vector, and those it may hold before it is pruned again.
LINKS = 24
MOST_LINKS = 40
# A link is pruned if another one is nearer to its end by this factor.
RELAXED = 1.2
ROWS_AT_ONCE = 512
QUERY_BLOCK_BYTES = 64 << 20


def beam_search(vectors: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nodes nearest to each query that a greedy walk from ``start`` finds, and all nodes it expanded.

    Unit vectors; distances are squared.  All queries walk in step.  Missing places hold -1.
    """
    many, row = len(queries), np.arange(len(queries))
    nodes, away = np.full((many, width), -1, np.int32), np.full((many, width), np.inf, np.float32)
    nodes[:, 0], away[:, 0] = start, 2 - 2 * queries @ vectors[start]
    done = np.zeros((many, width), bool)
    seen = []
    while True:
        open_away = np.where(done, np.inf, away)
        pick = open_away.argmin(axis=1)
        rows = np.flatnonzero(open_away[row, pick] < np.inf)
        if not len(rows):
            break
        at = nodes[rows, pick[rows]]
        done[rows, pick[rows]] = True
        seen.append(np.full(many, -1, np.int32))
        seen[-1][rows] = at

        near, held, held_away = links[at], nodes[rows], away[rows]
        far = 2 - 2 * np.matmul(vectors.take(near, axis=0), queries[rows][:, :, None])[:, :, 0]
        known = (near[:, :, None] == held[:, None, :]).any(axis=2)
        # What a beam has dropped is never nearer than its worst node, so it does not come back.
        far[known | (near < 0) | (far >= held_away.max(axis=1)[:, None])] = np.inf
        all_away = np.concatenate([held_away, far], axis=1)
        keep = np.argpartition(all_away, width - 1, axis=1)[:, :width]
        away[rows] = np.take_along_axis(all_away, keep, axis=1)
        nodes[rows] = np.take_along_axis(np.concatenate([held, near], axis=1), keep, axis=1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], np.zeros(near.shape, bool)], axis=1), keep, axis=1)
    nodes[np.isinf(away)] = -1
    return nodes, np.stack(seen, axis=1)


def prune(vectors: np.ndarray, own: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Up to LINKS links for each node of ``own`` out of its candidates ``found`` (-1: none), in MOST_LINKS places.

    The nearest candidate stays, and all those go that it is nearer to, by the factor RELAXED,
    than the node itself; then the next one that is left.
    """
    ends = vectors.take(found, axis=0)
    away = 2 - 2 * np.matmul(ends, vectors[own][:, :, None])[:, :, 0]
    away[(found < 0) | (found == own[:, None])] = np.inf
    order = np.argsort(away, axis=1, kind="stable")
    found, away = np.take_along_axis(found, order, axis=1), np.take_along_axis(away, order, axis=1)
    ends = np.take_along_axis(ends, order[:, :, None], axis=1)
    between = 2 - 2 * np.matmul(ends, ends.transpose(0, 2, 1))
    left, row = away < np.inf, np.arange(len(own))
    links = np.full((len(own), MOST_LINKS), -1, np.int32)
    for place in range(LINKS):
        next_one = left.argmax(axis=1)
        some = left[row, next_one]
        if not some.any():
            break
        links[some, place] = found[row, next_one][some]
        left &= RELAXED**2 * between[row, next_one] > away
        left[row, next_one] = False
    return links


def link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Give the ends of the new nodes' links a link in return; full nodes are pruned again."""
    ends = links[new]
    sources, ends = np.repeat(new, ends.shape[1])[ends.ravel() >= 0], ends[ends >= 0]
    order = np.argsort(ends, kind="stable")
    sources, ends = sources[order], ends[order]
    while len(ends):
        # A node that many new ones link to takes them in turns of one list each.
        nodes, first = np.unique(ends, return_index=True)
        place = np.arange(len(ends)) - np.repeat(first, np.diff(np.append(first, len(ends))))
        now = place < MOST_LINKS
        more = np.full((len(nodes), MOST_LINKS), -1, np.int32)
        more[np.searchsorted(nodes, ends[now]), place[now]] = sources[now]
        for at in range(0, len(nodes), ROWS_AT_ONCE):
            own, found = nodes[at : at + ROWS_AT_ONCE], more[at : at + ROWS_AT_ONCE]
            found = np.concatenate([links[own], found], axis=1)
            found = np.take_along_axis(found, np.argsort(found < 0, axis=1, kind="stable"), axis=1)
            full = (found >= 0).sum(axis=1) > MOST_LINKS
            links[own] = found[:, :MOST_LINKS]
            if full.any():
                links[own[full]] = prune(vectors, own[full], found[full])
        sources, ends = sources[~now], ends[~now]


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """The links of every vector (unit length, all different); every search starts at node 0.

    Vectors enter in growing batches, each searching the graph of those before it.
    """
    links = np.full((len(vectors), MOST_LINKS), -1, np.int32)
    ready = 1
    while ready < len(vectors):
        new = np.arange(ready, min(len(vectors), ready + min(max(ready // 4, 1), ROWS_AT_ONCE)))
        expanded = beam_search(vectors, links, 0, vectors[new], BUILD_BEAM)[1]
        links[new] = prune(vectors, new, expanded)
        link_back(vectors, links, new)
        ready = int(new[-1]) + 1
    return links


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one, in single precision; scaled first, so that no length overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each pair of rows in double precision."""
    a, b = (v / np.abs(v).max(axis=-1, keepdims=True) for v in (a, b))
    return (a * b).sum(axis=-1) / np.sqrt((a * a).sum(axis=-1) * (b * b).sum(axis=-1))


def graph_index(vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The stored graphs of ``vectors``: size, shard, node, ids, vector and links.

    Equal vectors are one node, which holds the ``k`` smallest of their ids: no query has use for more.
    """
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    nodes = rows.withColumn("place", place).where(F.col("place") <= k).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = store(nodes, "vector-nodes")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))
    dealt = nodes.select(F.size("vector").alias("size"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "ids", "vector")

    def build(rows: pa.Table) -> pa.Table:
        units = unit(matrix(rows, "vector").astype(float))
        # The most central vector comes first, the others in an order that says nothing about them.
        order = np.random.default_rng(len(units)).permutation(len(units))
        centre = int((units[order] @ units.mean(axis=0)).argmax())
        order[[0, centre]] = order[[centre, 0]]
        links = build_graph(units[order])
        return rows.take(pa.array(order)).append_column("node", pa.array(np.arange(len(order), dtype=np.int32))).append_column("links", pa.array(links.tolist(), pa.list_(pa.int32())))

    ship_package(vectors.sparkSession)
    kinds = {f.name: f.dataType.simpleString() for f in dealt.schema.fields}
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items()) + ", node int, links array<int>"
    return store(dealt.groupBy("size", "shard").applyInArrow(build, schema), "vector-graphs")


def nearest_by_graph(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """About the ``k`` candidates of largest cosine for each query: query_id, rank (from 1), ``id_col`` and score.

    The search is approximate; the score is the exact cosine of the given vectors.  Ties go to
    the smaller id.  A query is not its own neighbour, a query id counts once with its greatest
    vector, and only vectors of equal length are compared.  Null ids and vectors that are null,
    empty, zero or hold null or non-finite entries take no part.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0)
    index = graph_index(candidates.where(usable), k + 1, id_col, vector_col)
    queries = queries.where(usable).groupBy(F.col(id_col).alias("query_id")).agg(F.max(vector_col).alias("query")).withColumn("size", F.size("query"))

    # Every query visits every shard.  A block of queries is large, so a graph is sent out few times.
    last = index.agg(F.max("shard")).first()[0] or 0
    extent = queries.agg(F.sum("size")).first()[0] or 0
    blocks = -(-8 * extent // QUERY_BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block")
    asked = queries.select("query_id", "query", "size", block, F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard"))
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(int(blocks) - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", id_col, "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 2 + [pa.array([], pa.float64())], names=names)
        right = right.sort_by("node").combine_chunks()
        vectors, links, ids = matrix(right, "vector").astype(float), matrix(right, "links"), right.column("ids").combine_chunks()
        units, parts = unit(vectors), []
        sizes = ids.value_lengths().to_numpy()
        begins, ids = np.cumsum(sizes) - sizes, ids.flatten().to_numpy()
        query_ids, asked = left.column("query_id").to_numpy(), matrix(left, "query").astype(float)
        for at in range(0, len(asked), ROWS_AT_ONCE):
            own, own_ids = asked[at : at + ROWS_AT_ONCE], query_ids[at : at + ROWS_AT_ONCE]
            nodes = beam_search(units, links, 0, unit(own), max(SEARCH_BEAM, 2 * k))[0]
            row, place = np.nonzero(nodes >= 0)
            node = nodes[row, place]
            scores = cosines(own[row], vectors[node])
            many = sizes[node]
            found = ids[np.repeat(begins[node], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
            row, scores = np.repeat(row, many), np.repeat(scores, many)
            other = found != own_ids[row]
            row, scores, found = row[other], scores[other], found[other]
            keep = best(row, scores, found, k)
            parts.append((own_ids[row[keep]], found[keep], scores[keep]))
        return pa.table([pa.array(np.concatenate(p)) for p in zip(*parts)], names=names)

    keys = ["size", "shard", "block"]
    lists = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(search, f"query_id bigint, `{id_col}` bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
