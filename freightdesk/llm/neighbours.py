"""Approximate nearest neighbours by cosine, searched in learned partitions.

A bounded sample of the vectors is linked to a graph of nearest neighbours, which
is cut into partitions of equal size with few links between them. A small
classifier learns from the sample where a vector's neighbours lie. It puts every
vector into its most probable partition, and sends a query to the several most
probable ones, whose members are then ranked by their exact cosine. How many
partitions the queries of a search need is measured: some of them are compared
with all vectors, and enough partitions are searched to find their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightdesk.llm.vectors import blocks, usable, with_computed
from freightdesk.session import materialize

#: The most vectors and values that the classifier learns from, the fewest of them for a partition, and the most partitions.
SAMPLE_ROWS, SAMPLE_VALUES, ROWS_A_PARTITION, MAX_PARTITIONS = 16_384, 1 << 20, 64, 256
#: Links of a vector in the graph.
LINKS = 16
#: Queries compared with all vectors to set the number of partitions searched, and the share of neighbours to find.
TRIALS, TARGET = 256, 0.95
#: Rows of a partition, and queries, that one task compares.
CELL_ROWS = 16_384

_SEED = 20


class Index(NamedTuple):
    rows: DataFrame  # id, vector, partition
    router: np.ndarray
    copies: int


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows of length one; large and small entries are scaled by powers of two first."""
    matrix = matrix.astype(float)
    _, exponent = np.frexp(np.abs(matrix).max(axis=1, initial=0))
    matrix = np.ldexp(matrix, -exponent[:, None])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosines(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The cosine of each pair of rows; equal pairs give equal values wherever they stand."""
    def scaled(rows: np.ndarray) -> np.ndarray:
        return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, initial=0))[1][:, None])

    a, b = scaled(one.astype(float)), scaled(two.astype(float))
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


# -- partitions of the sample ---------------------------------------------------

def nearest_links(sample: np.ndarray, start: int, end: int, links: int) -> np.ndarray:
    """For rows ``start`` to ``end`` of unit vectors, the places of their nearest others."""
    near = sample[start:end] @ sample.T
    near[np.arange(end - start), np.arange(start, end)] = -np.inf
    return np.argpartition(-near, links - 1, axis=1)[:, :links]


def neighbour_graph(rows: DataFrame, sample: np.ndarray, links: int) -> np.ndarray:
    """Each sampled vector's nearest others, found in blocks by tasks."""
    spark, step = rows.sparkSession, 512
    shared = spark.sparkContext.broadcast(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch.column(0).to_pylist():
                found = nearest_links(shared.value, start, min(start + step, len(shared.value)), links)
                yield pa.record_batch([np.repeat(np.arange(start, start + len(found)), links), found.ravel()], ["a", "b"])

    tasks = -(-len(sample) // step)
    found = spark.range(0, len(sample), step, tasks).mapInArrow(run, "a long, b long").collect()
    pairs = np.array(found, np.int64)
    return pairs[np.argsort(pairs[:, 0], kind="stable"), 1].reshape(len(sample), links)


def balanced_partition(links: np.ndarray, parts: int) -> np.ndarray:
    """A partition for each node of the graph; sizes differ by few nodes and few links are cut.

    The graph is halved again and again. The order along its slowest wave says
    which nodes start on which side, and pairs change sides while that saves links.
    """
    out = np.zeros(len(links), np.int64)
    rng = np.random.default_rng(_SEED)

    def halve(nodes: np.ndarray, first: int, parts: int) -> None:
        if parts == 1:
            out[nodes] = first
            return
        size, place = len(nodes), np.full(len(links), len(nodes))
        place[nodes] = np.arange(size)
        inside = place[links[nodes]]

        def gathered(values: np.ndarray) -> np.ndarray:
            back = np.bincount(inside.ravel(), np.repeat(values, inside.shape[1]), size + 1)[:size]
            return np.append(values, 0)[inside].sum(axis=1) + back

        degree = np.maximum(gathered(np.ones(size)), 1)
        wave = rng.normal(size=size)
        for _ in range(50):
            wave -= (wave * degree).sum() / degree.sum()
            wave += gathered(wave) / degree
            wave /= np.abs(wave).max() or 1
        left = parts // 2
        side = np.zeros(size)
        side[np.argsort(wave, kind="stable")[size * left // parts:]] = 1
        for _ in range(30):
            gain = gathered(2 * side - 1) * (1 - 2 * side)
            a, b = (nodes_of[np.argsort(-gain[nodes_of], kind="stable")] for nodes_of in (np.flatnonzero(side == s) for s in (0, 1)))
            pairs = min(len(a), len(b))
            better = int((gain[a[:pairs]] + gain[b[:pairs]] > 0).sum()) // 2
            if not better:
                break
            side[a[:better]], side[b[:better]] = 1, 0
        halve(nodes[side == 0], first, left)
        halve(nodes[side == 1], first + left, parts - left)

    halve(np.arange(len(links)), 0, parts)
    return out


def train_router(sample: np.ndarray, targets: np.ndarray, steps: int = 300, batch: int = 4096) -> np.ndarray:
    """Weights of a multinomial logistic regression from unit vectors to shares of partitions."""
    rng = np.random.default_rng(_SEED)
    features = np.hstack([sample, np.ones((len(sample), 1))])
    weights = np.zeros((features.shape[1], targets.shape[1]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        rows = rng.choice(len(sample), min(batch, len(sample)), replace=False)
        scores = features[rows] @ weights
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = features[rows].T @ (odds / odds.sum(axis=1, keepdims=True) - targets[rows]) / len(rows)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def probable(router: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """All partitions for each vector, the most probable one first."""
    return np.argsort(-(unit(matrix) @ router[:-1] + router[-1]), axis=1, kind="stable")


# -- the index --------------------------------------------------------------------

def sampled(rows: DataFrame, count: int, length: int) -> np.ndarray:
    """Distinct vectors of about as many rows as the sample may have, chosen by the hash of their id."""
    most = min(SAMPLE_ROWS, max(2, SAMPLE_VALUES // length))
    share = min(1.0, most / count)
    chosen = rows.where(F.pmod(F.xxhash64("id", F.lit(_SEED)), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = np.array([r[0] for r in chosen.select("vector").limit(2 * most).collect()], float).reshape(-1, length)
    found = np.unique(found, axis=0)
    return found[np.random.default_rng(_SEED).permutation(len(found))]


def build_index(rows: DataFrame, key: str, column: str, k: int) -> Index | None:
    """Put every usable vector into a partition, for searches of up to ``k`` neighbours; none for no vectors.

    Rows with a null key or a vector that is null, zero, not finite or of
    another length than most take no part. Of equal vectors, those with the
    ``k`` + 1 smallest keys are kept: no search can return another one.
    """
    whole, length = usable(rows.select(F.col(key).alias("id"), F.col(column).alias("vector")), "vector")
    whole = whole.where(F.col("id").isNotNull() & F.exists("vector", lambda c: c != 0))
    if not (count := whole.count()):
        return None
    sample = sampled(whole, count, length)
    parts = int(min(MAX_PARTITIONS, max(1, count ** 0.5 / 8), max(1, len(sample) / ROWS_A_PARTITION)))
    router = np.zeros((length + 1, 1))
    if parts > 1:
        near = unit(sample)
        links = neighbour_graph(rows, near, LINKS)
        own = balanced_partition(links, parts)
        targets = np.eye(parts)[own] / 2
        np.add.at(targets, (np.arange(len(own))[:, None], own[links]), 0.5 / LINKS)
        router = train_router(near, targets)
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    first = whole.withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    return Index(materialize(_placed(first, router)), router, k)


def _placed(rows: DataFrame, router: np.ndarray) -> DataFrame:
    """``rows(id, vector)`` with their most probable partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in blocks(batches, "vector"):
            own = probable(router, matrix)[:, 0].astype(np.int32)
            yield pa.record_batch([*part.columns, pa.array(own)], ["id", "vector", "part"])

    vector = rows.schema["vector"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, vector {vector}, part int")


# -- searches ---------------------------------------------------------------------

def _partitions_needed(index: Index, asked: DataFrame, k: int) -> int:
    """How many partitions hold the target share of the true neighbours of some of the queries in ``asked``."""
    router = index.router
    if router.shape[1] == 1:
        return 1
    trials = asked.orderBy(F.xxhash64("query_id", F.lit(_SEED))).limit(TRIALS).select("query_id", "vector").collect()
    if not trials:
        return 1
    own, vectors = np.array([r[0] for r in trials]), np.array([r[1] for r in trials], float)
    near = unit(vectors)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, parts = np.full((len(near), k), -np.inf), np.zeros((len(near), k), np.int32)
        for part, matrix in blocks(batches, "vector"):
            found = near @ unit(matrix).T
            found[own[:, None] == part.column("id").to_numpy(zero_copy_only=False)] = -np.inf
            scores = np.hstack([scores, found])
            parts = np.hstack([parts, np.broadcast_to(part.column("part").to_numpy(), found.shape)])
            best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            scores, parts = np.take_along_axis(scores, best, 1), np.take_along_axis(parts, best, 1)
        trial, place = np.nonzero(scores > -np.inf)
        yield pa.record_batch([trial.astype(np.int32), scores[trial, place], parts[trial, place]], ["trial", "score", "part"])

    found = index.rows.mapInArrow(compared, "trial int, score double, part int")
    rank = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score")))
    true = np.array(found.withColumn("rank", rank).where(F.col("rank") <= k).select("trial", "part").collect(), np.int64)
    if not len(true):
        return router.shape[1]
    order = np.argsort(probable(router, vectors), axis=1)
    ranks = np.sort(order[true[:, 0], true[:, 1]])
    return int(ranks[int(np.ceil(TARGET * len(ranks))) - 1]) + 1


def search(index: Index, queries: DataFrame, key: str, column: str, k: int) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query: (query_id, rank, id, score), nearest first.

    ``score`` is the cosine in double precision; ties go to the smaller id. A
    query's own id is not returned. Queries that no cosine can be taken of have
    no rows, and those with fewer other vectors in the partitions searched have
    as many rows as there are. Rows that repeat an id count as one, with their best score.
    """
    if k > index.copies:
        raise ValueError(f"the index was built for up to {index.copies} neighbours")
    router = index.router
    length = len(router) - 1
    asked = queries.select(F.col(key).alias("query_id"), F.col(column).alias("vector"))
    asked = asked.where(F.col("query_id").isNotNull() & (F.size("vector") == length)
                        & F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
                        & F.exists("vector", lambda c: c != 0))

    asked = materialize(asked.withColumn("asked", F.col("vector")))
    searched = _partitions_needed(index, asked, k)

    def routed(matrix: np.ndarray) -> list[pa.Array]:
        parts = probable(router, matrix)[:, :searched].astype(np.int32)
        return [pa.FixedSizeListArray.from_arrays(pa.array(parts.ravel()), parts.shape[1]).cast(pa.list_(pa.int32()))]

    sent = with_computed(asked, "vector", "parts array<int>", routed).select(
        "query_id", "asked", F.explode("parts").alias("part"))
    # A partition with many rows or queries is compared in cells of bounded size.
    grid = F.broadcast(index.rows.groupBy("part").agg(_cells().alias("chunks")).join(
        sent.groupBy("part").agg(_cells().alias("turns")), "part"))
    members = index.rows.join(grid, "part").select(
        "part", F.pmod(F.xxhash64("id"), "chunks").cast("int").alias("chunk"),
        F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), "id", "vector")
    sent = sent.join(grid, "part").select(
        "part", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
        F.pmod(F.xxhash64("query_id"), "turns").cast("int").alias("turn"), "query_id", "asked")
    # Both sides' cells must have the same types: equal numbers of other types may go to other tasks and never meet.
    kinds = {c: t.schema[c].dataType.simpleString() for t, c in ((sent, "query_id"), (members, "id"))}
    cell = ["part", "chunk", "turn"]
    found = members.groupBy(*cell).cogroup(sent.groupBy(*cell)).applyInArrow(
        _compare(k), f"query_id {kinds['query_id']}, id {kinds['id']}, score double")
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _cells() -> F.Column:
    return F.ceil(F.count("*") / CELL_ROWS).cast("int")


def _compare(k: int):
    """The best ``k`` members of a cell for each of its queries."""
    def run(members: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if members.num_rows and queries.num_rows:
            (_, rows), = _matrices(members, "vector", members.num_rows)
            ids, near = members.column("id").combine_chunks(), unit(rows)
            places = ids.to_numpy(zero_copy_only=False)
            for part, asked in _matrices(queries, "asked", 512):
                own = part.column("query_id").combine_chunks()
                scores = unit(asked) @ near.T
                scores[own.to_numpy(zero_copy_only=False)[:, None] == places] = -np.inf
                last = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
                # What is equal up to rounding is told apart by the exact cosine.
                a, b = np.nonzero((scores >= last[:, None] - 1e-9) & (scores > -np.inf))
                exact = cosines(asked[a], rows[b])
                order = np.lexsort([places[b], -exact, a])
                a, b, exact = a[order], b[order], exact[order]
                kept = np.arange(len(a)) - np.searchsorted(a, a) < k
                out.append(pa.table([own.take(pa.array(a[kept])), ids.take(pa.array(b[kept])), exact[kept]],
                                    ["query_id", "id", "score"]))
        empty = pa.table([queries.column("query_id").slice(0, 0), members.column("id").slice(0, 0), pa.array([], pa.float64())],
                         ["query_id", "id", "score"])
        return pa.concat_tables([empty, *out])

    return run


def _matrices(table: pa.Table, column: str, step: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    for start in range(0, table.num_rows, step):
        part = table.slice(start, step)
        values = part.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        yield part, values.reshape(part.num_rows, -1)
