"""Principal components of all vectors, and the vectors turned and scaled to unit variance.

Spark sums the covariance; its eigenvectors come from spectral divide and conquer.  The polar
factor of the covariance less a shift tells the components above the shift from those below,
and each side is split again until single components are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.llm.arrow_text import map_batches
from matchlake.llm.vector_search import matrix

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues become 1 and -1.

    Halley's iteration with weights that follow ``low``, a lower bound of the smallest
    singular value (QDWH); six steps are enough for any matrix that is regular in double precision.
    """
    n, x, low = len(a), a / np.linalg.norm(a), EPS / 4
    while 1 - low > 4 * EPS:
        root = np.cbrt(4 * (1 - low**2) / low**4)
        first = np.sqrt(1 + root)
        p = first + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * first)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0]
        x = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
    return x


def split(a: np.ndarray, pick: np.random.Generator) -> tuple[np.ndarray, np.ndarray, float]:
    """Orthonormal bases of the subspaces of large and of small eigenvalues, and what still couples them.

    The shift is a middle value of the diagonal.  Others are tried where it hits an eigenvalue.
    """
    n = len(a)
    best = np.eye(n)[:, :1], np.eye(n)[:, 1:], np.inf
    for part in (0.5, 0.4, 0.6, 0.25, 0.75, 0.1, 0.9):
        values = np.diag(a)
        shift = np.quantile(values, part) if part == 0.5 else values.min() + part * np.ptp(values)
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(projector))
        if not 0 < k < n:
            continue
        upper = np.linalg.qr(projector @ pick.standard_normal((n, k)))[0]
        basis = np.linalg.qr(projector @ upper, mode="complete")[0]
        leak = np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k])
        if leak < best[2]:
            best = basis[:, :k], basis[:, k:], leak
        if leak <= 8 * n * EPS * np.linalg.norm(a):
            break
    return best


def components_of(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues in falling order, and their unit eigenvectors as rows."""
    size, pick = np.linalg.norm(covariance), np.random.default_rng(1)
    todo, values, vectors = [(covariance, np.eye(len(covariance)))], [], []
    # Upper parts are taken first, so parts below the wanted components are never split.
    while todo and len(values) < wanted:
        a, basis = todo.pop()
        coupled = np.linalg.norm(a - np.diag(np.diag(a)))
        upper, lower, leak = split(a, pick) if coupled > EPS * size else (None, None, np.inf)
        if leak >= coupled:
            order = np.argsort(-np.diag(a), kind="stable")
            values += np.diag(a)[order].tolist()
            vectors += list(basis.T[order])
            continue
        for side in (lower, upper):
            part = side.T @ a @ side
            todo.append(((part + part.T) / 2, basis @ side))
    return np.array(values[:wanted]), np.array(vectors[:wanted])


def summed(df: DataFrame, column: str, function: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``function`` (rows to a matrix) over all rows of ``column``; None without rows.

    Each task adds up its own batches, and the rows of these matrices are added on the way to
    the driver, which receives one matrix.
    """

    def batch_of(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()), pa.array([v.tolist() for v in rows.values()])], names=["i", "row"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + function(matrix(pa.Table.from_batches([batch]), column))
        if not np.isscalar(total):
            yield batch_of(dict(enumerate(total)))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for i, row in zip(table.column("i").to_pylist(), matrix(table, "row") if len(table) else ()):
                rows[i] = rows[i] + row if i in rows else row
        if rows:
            yield batch_of(rows)

    schema = f"i int, row array<{kind}>"
    rows = map_batches(map_batches(df.select(column), within, schema).repartition("i"), across, schema).collect()
    return np.array([r.row for r in sorted(rows, key=lambda r: r.i)]) if rows else None


def whiten(df: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Every vector on the leading principal components of all vectors, scaled to unit variance.

    ``vector_col`` holds whole numbers (array<bigint>, all of one length, without nulls inside);
    null vectors take no part.  One row per vector and component: ``id_col``, component (from 1,
    by falling variance), n (vectors fitted), deviation (the sum over dimensions of
    (n * x - sum)^2, null where it exceeds 64 bits), whitened, explained (the component's share
    of the variance) and identity_error (how far the covariance of whitened is from the
    identity, measured over all rows).  A component without variance has null in whitened and is
    left out of identity_error.  Repeated rows and null ids count like any others, and an empty
    table gives no rows.
    """
    rows = df.select(id_col, vector_col).where(f"`{vector_col}` is not null")
    kind = rows.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    sums = summed(rows, vector_col, lambda x: np.append(x.sum(axis=0), len(x))[None, :], "bigint")
    if sums is None:
        return rows.sparkSession.createDataFrame([], schema)
    n, sums = int(sums[0, -1]), sums[0, :-1]

    # Centred on whole numbers the products are exact; what is left of the mean comes off after.
    centre = np.rint(sums / n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        away = (x - centre).astype(float)
        return away.T @ away

    rest = (sums - n * centre) / n
    covariance = summed(rows, vector_col, products, "double") / n - np.outer(rest, rest)
    values, vectors = components_of(covariance, components)
    varied = values > len(covariance) * EPS * np.linalg.norm(covariance)
    turn = vectors.T / np.sqrt(np.where(varied, values, 1))
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)

    def whitened(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest) @ turn

    def moments(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([whitened(x)[:, varied], np.ones(len(x))])
        return w.T @ w

    found = summed(rows, vector_col, moments, "double") / n
    error = np.abs(found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1]) - np.eye(varied.sum())).max(initial=0)

    def deviations(x: np.ndarray) -> list[int | None]:
        away = n * x - sums
        if float(np.abs(away).max(initial=0)) ** 2 * len(sums) < 2**62:
            return (away * away).sum(axis=1).tolist()
        exact = (sum(v * v for v in row) for row in away.tolist())
        return [v if v < 2**63 else None for v in exact]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(pa.Table.from_batches([batch]), vector_col)
            row, many = np.repeat(np.arange(len(x)), k), len(x) * k
            arrays = [
                batch.column(id_col).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(many, n)),
                pa.array(deviations(x), pa.int64()).take(pa.array(row)),
                pa.array(whitened(x).ravel(), mask=np.tile(~varied, len(x))),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(many, error)),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return map_batches(rows, project, schema)
