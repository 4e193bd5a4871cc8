"""Whitening, graph search and hard negatives against plain numpy versions, on invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from matchlake.llm import graph_search
from matchlake.llm.graph_search import nearest_by_graph
from matchlake.llm.hard_negatives import hard_negatives
from matchlake.llm.whitening import components_of, whiten

WHOLE = "vec_id bigint, vector array<bigint>, label int, score string"


def clustered(n: int, size: int, seed: int = 4) -> np.ndarray:
    pick = np.random.default_rng(seed)
    return pick.standard_normal((12, size))[pick.integers(0, 12, n)] + 0.8 * pick.standard_normal((n, size))


def whole_rows(vectors: np.ndarray) -> list[tuple]:
    return [(i, v.tolist(), i % 4, "own") for i, v in enumerate(np.floor(100 * vectors).astype(np.int64))]


@pytest.mark.parametrize("values", [[9, 4, 4, 4, 1, 0, 0], [5.0] * 6, [1e6, 1, 1e-6], [2.0], [0.0, 0.0]])
def test_spectral_splitting_finds_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    found, vectors = components_of(a, 5)
    assert np.allclose(found, sorted(values, reverse=True)[:5], atol=1e-13 * max(values))
    assert np.allclose(a @ vectors.T, vectors.T * found, atol=1e-13 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-13)


def test_whitened_vectors(spark):
    rows = whole_rows(clustered(300, 10) * np.linspace(1, 3, 10))
    rows = [(i, [v + 100_000 for v in x], *rest) for i, x, *rest in rows]
    df = spark.createDataFrame([*rows, (None, rows[5][1], 1, None), (7, None, 1, None)], WHOLE).repartition(3)
    got = whiten(df, 4).collect()
    x = np.array([r[1] for r in rows] + [rows[5][1]])
    assert len(got) == 4 * len(x) and {r.n for r in got} == {len(x)}
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    away = len(x) * x - x.sum(axis=0)
    for r in got:
        i = len(rows) if r.vec_id is None else r.vec_id
        assert r.deviation == (away[i] ** 2).sum()
        assert abs(abs(r.whitened) - abs((x[i] - x.mean(axis=0)) @ vectors[:, -r.component]) / values[-r.component] ** 0.5) < 1e-9
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-10


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [3, 3], 0, None), (1, [3, 3], 0, None)], WHOLE)
    assert {(r.whitened, r.deviation, r.identity_error) for r in whiten(same).collect()} == {(None, 0, 0.0)}
    assert whiten(same.where("vec_id = 9")).collect() == []


def test_graphs_find_nearly_all_neighbours(spark, monkeypatch):
    """Several shards, equal vectors, ties, nulls and infinities."""
    monkeypatch.setattr(graph_search, "SHARD_VECTORS", 700)
    x = clustered(2000, 24)
    x[1500:1600] = x[3]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [None] * 24), (5005, [1.0, 2.0]), (None, [1.0] * 24)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id bigint, vector array<double>").repartition(3)
    got = nearest_by_graph(df.where("vec_id % 50 = 0 or vec_id > 4999 or vec_id = 3"), df, 5).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    lists: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        assert r.vec_id != r.query_id and abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12
        lists.setdefault(r.query_id, []).append(r.vec_id)
    assert set(lists) == {3, *range(0, 2000, 50)} and {len(v) for v in lists.values()} == {5}
    found = 0
    for i, ids in lists.items():
        score = unit @ unit[i]
        score[i] = -2
        found += len(set(np.lexsort([np.arange(2000), -score.round(12)])[:5].tolist()) & set(ids))
    assert found >= 0.95 * 5 * len(lists)
    assert lists[3] == [1500, 1501, 1502, 1503, 1504] and lists[1550] == [3, 1500, 1501, 1502, 1503]
    assert nearest_by_graph(df, df.where("vec_id < 0"), 5).collect() == []
    assert nearest_by_graph(df.where("vec_id < 0"), df, 5).collect() == []


def plain_negatives(rows: list[tuple], anchors: list[int]) -> set[tuple]:
    out = set()
    for a in anchors:
        _, own, label, _ = rows[a]
        score = {i: sum(p * q for p, q in zip(own, v)) for i, v, *_ in rows}
        ordered = sorted((r for r in rows if r[0] != a), key=lambda r: (-score[r[0]], r[0]))
        for p in [r[0] for r in ordered if r[2] == label][:5]:
            fits = [r[0] for r in ordered if r[2] != label and 80 * score[p] <= 100 * score[r[0]] <= 100 * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:5], 1)}
    return out


def test_hard_negatives(spark, monkeypatch):
    """Small blocks and tiles, ties, equal vectors, dimensions that fill no byte, and nulls."""
    for name, size in (("ANCHOR_ROWS", 20), ("CANDIDATE_ROWS", 150), ("TABLE_ANCHORS", 7), ("TILE_ROWS", 32)):
        monkeypatch.setattr(f"matchlake.llm.hard_negatives.{name}", size)
    x = clustered(400, 11)
    x[200:240] = x[8]
    x[300] = 0
    rows = whole_rows(x)
    rows += [(400, rows[8][1], 9, "alone")]
    odd = [(None, rows[0][1], 1, ""), (501, None, 1, ""), (502, rows[0][1], None, ""), (503, [1, 2, 3], 1, "")]
    df = spark.createDataFrame([*rows, *odd], WHOLE).repartition(3)
    got = [tuple(r) for r in hard_negatives(df.where("vec_id % 10 = 0 or vec_id = 8"), df, 5, 5, 80).collect()]
    expected = plain_negatives(rows, [8, *range(0, 401, 10)])
    assert len(got) == len(expected) > 100 and set(got) == expected
    assert hard_negatives(df, df.where("vec_id < 0"), 5, 5, 80).collect() == []
    assert hard_negatives(df.where("vec_id < 0"), df, 5, 5, 80).collect() == []
