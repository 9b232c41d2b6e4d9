"""Whitening: vectors turned to their principal components, each scaled to variance one.

The components come from an incremental eigendecomposition. Each task keeps the
eigenvalues and eigenvectors of what it has read. A block of rows, centred, is
reduced to a triangle with the same products, and each row of that changes the
decomposition by a rank-one update: the new eigenvalues are the roots of a secular
equation, in which directions that the update leaves alone are deflated. Tasks'
results are merged by the same updates, a few at a time. One more pass over the
data then measures its covariance in the basis found, and a small
eigendecomposition of that (Rayleigh-Ritz) removes the errors that added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdesk.llm.arrays import lists
from freightdesk.llm.vectors import blocks, largest_integer, with_computed
from freightdesk.session import materialize, materialize_counted

#: Decompositions that one task merges.
FAN_IN = 16

_SPECTRUM = "count long, sums array<long>, values array<double>, vectors array<double>"


class Spectrum(NamedTuple):
    """Rows' number and sums, and the eigenvalues (rising) and eigenvectors of their centred products."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


class Whitening(NamedTuple):
    count: int
    sums: np.ndarray
    components: np.ndarray  # a column each, by falling variance
    variances: np.ndarray
    total_variance: float


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each root of ``1 + sum(weights / (poles - root)) = 0`` less each pole, as a matrix (pole, root).

    The poles rise and one root lies above each. Roots are sought as distances
    from their nearer pole, which keeps small differences exact.
    """
    size = len(poles)
    gaps = np.append(np.diff(poles), 2 * weights.sum())
    middle = 1 + (weights[:, None] / (poles[:, None] - poles - gaps / 2)).sum(axis=0)
    beyond = (middle < 0) & (np.arange(size) < size - 1)
    away = poles[:, None] - poles[np.arange(size) + beyond]
    low, high = np.where(beyond, -gaps / 2, 0), np.where(beyond, 0, gaps / 2)
    for _ in range(60):
        guess = (low + high) / 2
        right = 1 + (weights[:, None] / (away - guess)).sum(axis=0) < 0
        low, high = np.where(right, guess, low), np.where(right, high, guess)
    return np.where(beyond, low, high) - away


def updated(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after adding the outer product of ``change`` with itself."""
    weights = vectors.T @ change
    least = 8 * np.finfo(float).eps * max(values[-1], weights @ weights)
    reach = np.sqrt(weights @ weights)
    vectors, live = vectors.copy(), []
    for i in np.flatnonzero(np.abs(weights) * reach > least):
        if live and values[i] - values[j := live[-1]] <= least:
            # Equal eigenvalues: turn their plane until only one direction meets the change.
            length = np.hypot(weights[i], weights[j])
            cos, sin = weights[i] / length, weights[j] / length
            vectors[:, [j, i]] = vectors[:, [j, i]] @ np.array([[cos, sin], [-sin, cos]])
            weights[j], weights[i] = 0, length
            live.pop()
        live.append(i)
    if not live:
        return values, vectors
    poles = values[live]
    above = secular_roots(poles, weights[live] ** 2)
    # Weights for which the roots found are exact, so that the new vectors are orthogonal.
    size = np.arange(len(live))
    others = np.where(size < size[:, None], poles, np.append(poles[1:], 0)) - poles[:, None]
    others[:, -1] = 1
    exact = np.sqrt(np.prod(above / others, axis=1)) * np.sign(weights[live])
    turn = exact[:, None] / above
    vectors[:, live] = vectors[:, live] @ (turn / np.linalg.norm(turn, axis=0))
    values = values.copy()
    values[live] = poles + np.diagonal(above)
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def extended(old: Spectrum | None, count: int, sums: np.ndarray, changes: np.ndarray) -> Spectrum:
    """``old`` with ``count`` rows more, whose centred products are those of ``changes``."""
    if old is None:
        old = Spectrum(0, np.zeros_like(sums), np.zeros(len(sums)), np.eye(len(sums)))
    _, _, values, vectors = old
    if old.count:
        apart = sums / count - old.sums / old.count
        changes = np.vstack([changes, apart * np.sqrt(old.count / (old.count + count) * count)])
    for change in changes:
        if change.any():
            values, vectors = updated(values, vectors, change)
    return Spectrum(old.count + count, old.sums + sums, values, vectors)


def _row(found: Spectrum) -> pa.RecordBatch:
    columns = [lists(v.ravel(), np.array([v.size])) for v in found[1:]]
    return pa.record_batch([pa.array([found.count]), *columns], list(Spectrum._fields))


def _decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = None
    for _, rows in blocks(batches, "vector"):
        sums = rows.sum(axis=0)
        found = extended(found, len(rows), sums, np.linalg.qr(rows - sums / len(rows), "r"))
    if found:
        yield _row(found)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = None
    for batch in batches:
        for r in batch.to_pylist():
            one = Spectrum(r["count"], *(np.array(r[c]) for c in Spectrum._fields[1:]))
            vectors = one.vectors.reshape(len(one.sums), -1)
            if found:
                found = extended(found, one.count, one.sums, np.sqrt(np.maximum(one.values, 0))[:, None] * vectors.T)
            else:
                found = one._replace(vectors=vectors)
    if found:
        yield _row(found)


def decompose(rows: DataFrame) -> Spectrum | None:
    """The eigendecomposition of the centred products of ``rows(vector)``, none for no rows."""
    parts, left = materialize_counted(rows.mapInArrow(_decompose, _SPECTRUM))
    while left > 1:
        parts, left = materialize_counted(parts.repartition(-(-left // FAN_IN)).mapInArrow(_merge, _SPECTRUM))
    if not left:
        return None
    r = parts.first()
    return Spectrum(r["count"], *(np.array(v) for v in r[1:3]), np.array(r["vectors"]).reshape(len(r["sums"]), -1))


def fit(rows: DataFrame, components: int) -> Whitening | None:
    """The ``components`` strongest of the integer vectors in ``rows(vector)``, none for no rows.

    Variances have the number of rows as divisor. Components without variance
    are left out, as nothing can scale them to one.
    """
    if (found := decompose(rows)) is None:
        return None
    basis, _ = np.linalg.qr(found.vectors)
    mean = found.sums / found.count

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for _, matrix in blocks(batches, "vector"):
            turned = (matrix - mean) @ basis
            total += turned.T @ turned
        place = np.flatnonzero(np.triu(np.ones(basis.shape)))
        yield pa.record_batch([place, total.ravel()[place]], ["place", "total"])

    sums = rows.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total")).collect()
    covariance = np.zeros(basis.size)
    covariance[[r[0] for r in sums]] = [r[1] / found.count for r in sums]
    values, turn = np.linalg.eigh(covariance.reshape(basis.shape), "U")
    values, vectors = values[::-1], (basis @ turn)[:, ::-1]
    strong = min(components, int((values > len(values) * np.finfo(float).eps * values[0]).sum()))
    return Whitening(found.count, found.sums, vectors[:, :strong], values[:strong], float(values.sum()))


def whiten(rows: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``rows`` with ``whitened`` and ``deviation`` in place of their integer vectors.

    ``whitened`` has a number for each component. ``deviation`` is the sum of
    squares of the vector times the model's count less its sums, an exact
    measure of how far out the vector lies; null where 64 bits don't hold it.
    Columns of these names are replaced.
    """
    turn = model.components / np.sqrt(model.variances)

    def turned(matrix: np.ndarray) -> list[pa.Array]:
        found = (matrix - model.sums / model.count) @ turn
        size = ((matrix * float(model.count) - model.sums) ** 2).sum(axis=1)
        exact = ((matrix * model.count - model.sums) ** 2).sum(axis=1)
        return [lists(found.ravel(), np.full(len(found), found.shape[1])), pa.array(exact, mask=size > 2.0 ** 62)]

    return with_computed(rows, column, "whitened array<double>, deviation long", turned)


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``rows(vector)`` is from the identity, at its worst entry."""
    size = len(model.variances)
    if not size:
        return 0.0
    white = whiten(rows, "vector", model)
    errors = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j))
              for i in range(size) for j in range(i + 1)]
    return max(white.agg(*errors).first())


def whole_vectors(rows: DataFrame, column: str, length: int, scale: int) -> DataFrame:
    """``rows`` with the vectors' entries times ``scale``, rounded down.

    Entries too large for 64-bit sums of squares count as the largest allowed.
    """
    most = float(largest_integer(length))
    return rows.withColumn(column, F.transform(column, lambda c: F.floor(
        F.greatest(F.least(c.cast("double") * scale, F.lit(most)), F.lit(-most)))))


def distinct_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Each vector once, written, as ``vector``."""
    return materialize(rows.select(F.col(column).alias("vector")).distinct())
