"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are rounded to whole numbers, so distances, errors and ties are exact and
come out alike on every machine. The distances to all entries of a codebook need
one matrix product, which BLAS has for floating point only. Numbers are therefore
broken into limbs, short enough for each product's sums to stay below 2**53 and
so be exact; the products are put together again in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdesk.llm.vectors import blocks, largest_integer, with_computed

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256


def whole_numbers(matrix: np.ndarray, scale: int) -> np.ndarray:
    """Entries times ``scale``, rounded down; those too large for 64-bit distances count as the largest allowed."""
    most = largest_integer(matrix.shape[1])
    with np.errstate(over="ignore"):
        return np.clip(np.floor(matrix.astype(float) * scale), -most, most).astype(np.int64)


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Arrays of whole numbers up to 2**(bits - 1) that, each shifted by ``bits`` more, add up to ``values``."""
    half, out = 1 << (bits - 1), []
    while not out or values.any():
        low = ((values + half) & ((1 << bits) - 1)) - half
        out.append(low.astype(float))
        values = (values - low) >> bits
    return out


def dot_products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact dot products of the rows of two integer matrices."""
    bits = (55 - one.shape[1].bit_length()) // 2
    out = np.zeros((len(one), len(two)), np.int64)
    right = limbs(two, bits)
    for i, a in enumerate(limbs(one, bits)):
        for j, b in enumerate(right):
            out += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return out


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of the nearest entries of each row, and its squared distance."""
    away = (entries ** 2).sum(axis=1) - 2 * dot_products(values, entries)
    best = away.argmin(axis=1)
    return best, away[np.arange(len(best)), best] + (values ** 2).sum(axis=1)


def bounds(length: int, parts: int) -> list[tuple[int, int]]:
    """Where each part of a vector begins and ends; lengths differ by one where they can't be equal."""
    edges = [length * p // parts for p in range(parts + 1)]
    return list(zip(edges, edges[1:]))


def train(vectors: DataFrame, key: str, column: str, parts: int = PARTS, entries: int = ENTRIES,
          rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks for usable vectors: one row for each entry, the parts' entries side by side.

    They start as the vectors of the smallest keys and move to their members'
    mean, rounded down, in each round. An entry without members stays. Fewer
    vectors than ``entries`` give as many entries. Equal keys are taken in the
    order of their vectors.
    """
    first = vectors.select(column).orderBy(F.col(key).asc_nulls_last(), column).limit(entries).collect()
    books = whole_numbers(np.array([r[0] for r in first], float), scale) if first else np.zeros((0, 0), np.int64)
    for _ in range(rounds if first else 0):
        members = vectors.select(column).mapInArrow(
            _tally(books, column, parts, scale), "entry int, place int, members long, total long")
        sums = members.groupBy("entry", "place").agg(F.sum("members"), F.sum("total")).collect()
        books = books.copy()
        for entry, place, count, total in sums:
            books[entry, place] = total // count
    return books


def _tally(books: np.ndarray, column: str, parts: int, scale: int):
    """A task's members and sums for each entry and place of a vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, totals = np.zeros_like(books), np.zeros_like(books)
        for _, matrix in blocks(batches, column):
            values = whole_numbers(matrix, scale)
            for a, b in bounds(books.shape[1], parts):
                best, _ = nearest(values[:, a:b], books[:, a:b])
                order = np.argsort(best, kind="stable")
                found, starts = np.unique(best[order], return_index=True)
                members[found, a:b] += np.diff(starts, append=len(best))[:, None]
                totals[found, a:b] += np.add.reduceat(values[order, a:b], starts, axis=0)
        entry, place = np.nonzero(members)
        yield pa.record_batch([entry.astype(np.int32), place.astype(np.int32), members[entry, place], totals[entry, place]],
                              ["entry", "place", "members", "total"])

    return run


def encode(vectors: DataFrame, column: str, books: np.ndarray, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """``vectors`` with ``code`` and ``error`` in place of the vectors; columns of these names are replaced.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared
    distance of the rounded vector from what its code stands for. At most 256
    entries fit a code. Entries beyond the largest allowed count as that.
    """
    if len(books) > 256:
        raise ValueError("two digits can't number more than 256 entries")

    def coded(matrix: np.ndarray) -> list[pa.Array]:
        values = whole_numbers(matrix, scale)
        found = [nearest(values[:, a:b], books[:, a:b]) for a, b in bounds(books.shape[1], parts)]
        codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
        return [pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(sum(error for _, error in found))]

    return with_computed(vectors, column, "code string, error long", coded)


def digest(books: np.ndarray, parts: int = PARTS) -> str:
    """SHA-256 of all entries' numbers by part, entry and position."""
    numbers = [n for a, b in bounds(books.shape[1], parts) for n in books[:, a:b].ravel().tolist()]
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
