"""Near-duplicate documents by SimHash fingerprints, linked through vantage-point trees.

A text's fingerprint has one bit per position of a 64-bit hash, set where more
than half of its word shingles have it set. Documents are linked when their
fingerprints differ in few bits, and documents that links connect form a group.

Distinct fingerprints are dealt to shards by a vantage-point tree: a node keeps
a fingerprint and a radius, and sends what lies within the radius to one side
and the rest to the other. What lies so near beyond the radius that a partner
may be inside goes to both sides, so each linked pair meets in some shard. A
shard splits its members further in the same way, skips the branches that the
triangle inequality rules out, and compares what is left exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdesk.llm.graph import components
from freightdesk.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Distinct fingerprints for each shard, sampled ones to plan it, and the most shards planned.
SHARD_ROWS, SHARD_SAMPLE, MAX_SHARDS = 16_384, 64, 65_536
#: Members of a shard that are compared directly.
LEAF_ROWS = 512

_LANES = np.uint64(0x0101010101010101)

Node = tuple[int, int, object, object] | None


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group ``docs(doc_id, text)``: one row (doc_id, fingerprint, component_id, text_hash) for each row.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. ``fingerprint`` has 16 lower-case hexadecimal digits.
    ``text_hash`` tells rows apart that share a doc_id.

    A null text counts as empty. A text without words has fingerprint zero and
    is linked like any other; one with fewer than ``words`` words has a single
    shingle. Rows that repeat a doc_id are treated one by one. A null doc_id
    keeps its row and never names a group that has another id. Other columns
    are ignored, and an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, words))
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = components(linked(distinct, max_bits)).select(F.col("node").alias("print"), "root")
    rooted = materialize(distinct.join(roots, "print"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    merged = rooted.join(groups, "root").select("print", "component_id")
    classes = distinct.join(merged, "print", "left").select(
        "print", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(classes, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id", "text_hash")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id, with all its columns.

    Where several texts of a group share that id, one of them stays. Rows that
    repeat both id and text stay or go together. Of texts whose whole group has
    null ids, one of each fingerprint stays.
    """
    group = F.coalesce(F.col("component_id").cast("string"), F.col("fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    kept = near_duplicates(docs).groupBy(group).agg(first).select(
        F.col("first.doc_id").alias("_kept_id"), F.col("first.text_hash").alias("_kept_hash"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]) & (text_hash() == kept["_kept_hash"]), "left_semi")


def text_hash() -> F.Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print, text_hash) for each row; the 64 bits of ``print`` are a signed integer's."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64)), batch.column(2)],
                                  ["doc_id", "print", "text_hash"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")), text_hash())
    return texts.mapInArrow(hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long, text_hash long")


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, A-Z lower-cased, repeats counted."""
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[min(words, len(tokens)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, last)), np.uint64, len(last))
    return majority(hashes)


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in more than half of the hashes."""
    out = 0
    blocks = np.arange(0, len(hashes), 255)  # a lane of eight bits counts to 255
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, blocks)
        counts = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for lane in np.flatnonzero(2 * counts > len(hashes)):
            out |= 1 << (8 * int(lane) + bit)
    return out


def linked(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all distinct ``print`` values at most ``max_bits`` apart.

    Each shard returns a star for each group that it finds instead of its
    pairs, so there are never more edges than fingerprints in the shards.
    """
    count = prints.count()
    shards = min(MAX_SHARDS, -(-count // SHARD_ROWS))
    sample = [r[0] for r in prints.select("print").orderBy(F.xxhash64("print"))
              .limit(shards * SHARD_SAMPLE).collect()] if shards > 1 else []
    tree = numbered(plan(np.array(sample, np.int64).view(np.uint64), SHARD_SAMPLE, max_bits))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for shard, rows in routed(tree, values, max_bits):
                yield pa.record_batch([pa.array(np.full(len(rows), shard)), pa.array(rows.view(np.int64))],
                                      ["shard", "print"])

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(shard["print"].to_numpy().view(np.uint64))
        found = [e for e in stars(values, max_bits) if len(e)]
        edges = np.concatenate(found) if found else np.zeros((0, 2), np.uint64)
        return pd.DataFrame(edges.view(np.int64), columns=["a", "b"])

    dealt = prints.select("print").mapInArrow(deal, "shard long, print long")
    return dealt.groupBy("shard").applyInPandas(compare, "a long, b long")


def distances(value: np.uint64, values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values ^ value).astype(np.int16)


def split(values: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius with the least on both sides, or none that is worth it."""
    best, cost = None, 0.9 * len(values)
    for point in values[:: -(-len(values) // 8)]:
        away = distances(point, values)
        counts = np.cumsum(np.bincount(away, minlength=65 + max_bits))
        inner, outer = counts[max_bits:65 + max_bits][:65], len(values) - counts[:65]
        # Work within a side grows with its square.
        work = np.sqrt(inner.astype(float) ** 2 + outer.astype(float) ** 2)
        radius = int(np.argmin(work))
        if work[radius] < cost and outer[radius] and counts[radius]:
            best, cost = (point, radius), work[radius]
    return best


def plan(values: np.ndarray, least: int, max_bits: int) -> Node:
    """A tree whose leaves hold about ``least`` of the values; none stands for a leaf."""
    if len(values) <= 1.5 * least or not (found := split(values, max_bits)):
        return None
    away = distances(found[0], values)
    return (int(found[0]), found[1], plan(values[away <= found[1]], least, max_bits),
            plan(values[away > found[1]], least, max_bits))


def numbered(tree: Node) -> object:
    """The tree with numbers for its leaves."""
    numbers = iter(range(1 << 40))

    def walk(node: object) -> object:
        return next(numbers) if node is None else (*node[:2], walk(node[2]), walk(node[3]))

    return walk(tree)


def routed(node: object, values: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """The members of each leaf, with those beyond a border that may have a partner inside."""
    if not len(values):
        return
    if isinstance(node, int):
        yield node, values
        return
    away = distances(np.uint64(node[0]), values)
    yield from routed(node[2], values[away <= node[1] + max_bits], max_bits)
    yield from routed(node[3], values[away > node[1]], max_bits)


def stars(values: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Edges from each value to the first of those that links lead to, branch by branch."""
    if len(values) > LEAF_ROWS and (found := split(values, max_bits)):
        away = distances(found[0], values)
        yield from stars(values[away <= found[1] + max_bits], max_bits)
        yield from stars(values[away > found[1]], max_bits)
        return
    first = np.arange(len(values))
    for start in range(0, len(values), LEAF_ROWS):
        block = values[start:start + LEAF_ROWS]
        for other in range(start, len(values), LEAF_ROWS):
            near = np.bitwise_count(block[:, None] ^ values[None, other:other + LEAF_ROWS]) <= max_bits
            one, two = np.nonzero(near)
            if len(one) > len(block) or other > start:
                join(first, one + start, two + other)
    moved = np.flatnonzero(first != np.arange(len(values)))
    yield np.stack([values[moved], values[first[moved]]], axis=1)


def join(first: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
    """Merge the groups of linked members; ``first`` keeps the first member of each group."""
    while len(one):
        a, b = first[one], first[two]
        apart = a != b
        one, two = one[apart], two[apart]
        np.minimum.at(first, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (first[first] != first).any():
            first[:] = first[first]
