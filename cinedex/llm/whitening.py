"""Whitening of embeddings: their strongest directions, scaled to unit variance.

The centred vectors are reduced block by block to a small triangular factor
(QR), so their covariance is never formed and no digits are lost by squaring.
The factor is reduced to two diagonals; the differential quotient-difference
algorithm gives its singular values, and twisted factorisations the directions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedex.llm.common import saved

EPS = np.finfo(float).eps
FACTORS_AT_ONCE = 16


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction of a square matrix: its diagonal, the one above, and the right-hand rotation."""
    a, size = r.copy(), len(r)
    rotation = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(v)
        return v / norm if norm else v

    for k in range(size):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < size:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            rotation[:, k + 1 :] -= 2 * np.outer(rotation[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), rotation


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds transform, or None if the shift exceeds the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for k, above in enumerate(e):
        if d < 0:
            return None
        total = d + above
        ratio = q[k + 1] / total if total else 1.0
        new_q.append(total)
        new_e.append(above * ratio)
        d = d * ratio - shift if total else q[k + 1] - shift
    return None if d < 0 else ([*new_q, d], new_e, shift)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, each to high relative accuracy."""
    found, blocks = [], [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS**2 * (moved + min(q[k], q[k + 1]))), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            # The smaller eigenvalue of the last two rows is close to the smallest one once those rows settle.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
            guess = max(0.0, (a + b - math.hypot(a - b, 2 * math.sqrt(c))) / 2)
            for shift in (guess * (1 - 4 * EPS), guess / 2, guess / 16, 0.0):
                if swept := _sweep(q, e, shift):
                    q, e = swept[:2]
                    moved += shift
                    break
        found.append(q[0] + moved)
    return np.sort(found)[::-1]


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix for some squared singular values, largest first, as rows.

    For each value the matrix is factored from above and from below, and the
    two are joined where they agree best.  Vectors of nearly equal values are
    joined at different places and kept at right angles.
    """
    size, tiny = len(diagonal), EPS * max(math.sqrt(values[0]), EPS)
    a = np.where(np.abs(diagonal) < tiny, tiny, diagonal).tolist()
    d, link = [x * x for x in a], [b / x for b, x in zip(above.tolist(), a)]

    def nudge(x: float) -> float:
        return x or tiny * tiny

    vectors = []
    for at, value in enumerate(values.tolist()):
        s, down = [-value], []
        for k in range(size - 1):
            down.append(d[k] * link[k] / nudge(d[k] + s[k]))
            s.append(down[k] * link[k] * s[k] - value)
        p, up = [0.0] * size, [0.0] * (size - 1)
        p[-1] = nudge(d[-1] - value)
        for k in range(size - 2, -1, -1):
            ratio = d[k] / nudge(d[k] * link[k] ** 2 + p[k + 1])
            up[k] = link[k] * ratio
            p[k] = nudge(p[k + 1] * ratio - value)
        near = [v for v, other in zip(vectors, values) if other - value <= 1e-3 * value]
        best, longest = None, 0.0
        for twist in np.argsort(np.abs(np.array(s) + p + value), kind="stable"):
            z = np.zeros(size)
            z[twist] = 1.0
            for k in range(twist - 1, -1, -1):
                z[k] = -down[k] * z[k + 1]
            for k in range(twist, size - 1):
                z[k + 1] = -up[k] * z[k]
            z /= np.linalg.norm(z)
            for _ in range(2):
                for v in near:
                    z -= (v @ z) * v
            if (length := np.linalg.norm(z)) > longest:
                best, longest = z / length, length
            if longest > 0.5:
                break
        vectors.append(best)
    return np.array(vectors)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


@dataclass
class Whitening:
    """Means and strongest directions of ``n`` distinct vectors.

    ``directions`` has a unit vector for each component and ``variances`` what
    the vectors vary along it, of ``total`` in all directions.
    ``identity_error`` is the largest difference between the whitened vectors'
    covariance, as measured, and the identity.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def whiten(self, vector: Column | str) -> Column:
        """Vectors, centred and projected on the components, over the components' deviations."""
        centre, scaled = np.array(self.sums), (self.directions / np.sqrt(self.variances)[:, None] / self.n).T
        n, size, width = self.n, len(self.sums), len(self.variances)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            found = (_matrix(vectors, size) * n - centre) @ scaled
            return pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype="int32") * width, found.ravel())

        return project(vector)


def _per_task(rows: DataFrame, compute: Callable[[Iterator[pa.Array]], np.ndarray]) -> DataFrame:
    """One row of numbers for each task that has rows, computed from the arrays in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            if first.num_rows:
                arrays = (batch.column(0) for batch in chain([first], batches))
                yield pa.RecordBatch.from_arrays([pa.array([compute(arrays).ravel()])], ["found"])

    return rows.mapInArrow(run, "found array<double>")


def _factor(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred vectors, from those of blocks."""
    size = len(sums)

    def reduce(blocks: Iterator[np.ndarray]) -> np.ndarray:
        r = np.zeros((0, size))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        return np.vstack([r, np.zeros((size - len(r), size))])

    def centred(arrays: Iterator[pa.Array]) -> np.ndarray:
        return reduce((_matrix(a, size) * n - sums) / n for a in arrays)

    def stacked(arrays: Iterator[pa.Array]) -> np.ndarray:
        return reduce(_matrix(a, size) for a in arrays)

    factors = saved(_per_task(vectors, centred), "factors")
    while (left := factors.count()) > 1:
        fewer = factors.repartition(-(-left // FACTORS_AT_ONCE))
        factors = saved(_per_task(fewer, stacked), "factors")
    return np.array(factors.first().found).reshape(size, size)


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit the ``components`` strongest directions to the distinct rows of one column of integer vectors.

    Directions in which the vectors don't vary are left out, so there may be
    fewer, or none.  All vectors have one length and no NULL; without any, the
    result is None.
    """
    vectors = saved(vectors.distinct(), "distinct-vectors")
    n = vectors.count()
    if not n:
        return None
    size = len(vectors.first()[0])
    entries = vectors.select(F.posexplode(vectors.columns[0]).alias("at", "x"))
    sums = np.array([r.total for r in entries.groupBy("at").agg(F.sum("x").alias("total")).orderBy("at").collect()])
    diagonal, above, rotation = bidiagonal(_factor(vectors, n, sums))
    values = squared_singular_values(diagonal, above)
    top = values[:components][values[:components] > size * EPS**2 * max(values[0], 1.0)]
    directions = right_vectors(diagonal, above, top) @ rotation.T if len(top) else np.zeros((0, size))
    model = Whitening(n, sums.tolist(), directions, top / n, float(values.sum()) / n)
    if len(top):
        model.identity_error = _identity_error(vectors.select(model.whiten(vectors.columns[0]).alias("w")), len(top))
    return model


def _identity_error(whitened: DataFrame, size: int) -> float:
    """Largest entry of the covariance of (centred) whitened vectors, less the identity."""
    products = [F.avg(F.col("w")[i] * F.col("w")[j]) - float(i == j) for i in range(size) for j in range(i + 1)]
    return max(map(abs, whitened.agg(*products).first()))
