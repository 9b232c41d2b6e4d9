"""Vector codes, whitening and neighbour search against plain NumPy and integers."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from conftest import data_dir

from freightdesk.llm import neighbours, queries, vector_codes, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code string, whitened int, rank string"


def made_up(spark, scratch, rows):
    """A folder with a table of vectors and columns called like results."""
    table = spark.createDataFrame([(i, v, label, "x", 1, "y") for i, v, label in rows], SCHEMA)
    table.write.mode("overwrite").parquet(f"{scratch}/embeddings.parquet")
    return scratch


def odd_rows(count=120, length=16):
    """Small random vectors, copies, and vectors that are null, zero, too short or not finite."""
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=length).round(1).tolist(), i % 3 or None) for i in range(count)]
    rows += [(200 + i, rows[0][1], 1) for i in range(12)]
    inf, nan = float("inf"), float("nan")
    rows += [(300, None, 1), (301, [0.0] * length, 2), (302, [1.0] * (length - 1) + [None], 2), (303, [inf] + [1.0] * (length - 1), 1),
             (304, [nan] * length, None), (305, [], 1), (306, [1.0] * 3, 1), (350, None, None), (-1, [-0.5] * length, None)]
    return rows


def stored(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    whole = [r for r in rows if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]
    length = max(map(len, (r.embedding for r in whole)), default=0)
    return [r for r in whole if len(r.embedding) == length]


def folder_of(case, spark, scratch):
    return made_up(spark, scratch, odd_rows()) if case == "made up" else data_dir(case)


CASES = pytest.mark.parametrize("case", ["sf0.01", "odd", "made up"])


def plain_codes(rows):
    """Codebooks learned and used one part at a time, with Python's integers."""
    values = {r.vec_id: [int(np.floor(256 * float(c))) for c in r.embedding] for r in rows}
    width = len(rows[0].embedding) // 16
    parts = {i: [v[p * width:(p + 1) * width] for p in range(16)] for i, v in values.items()}
    books = [[parts[i][p] for i in sorted(parts)[:64]] for p in range(16)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for found in parts.values():
                members[nearest(found[p], book)[1]].append(found[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[n])] if n in members else entry for n, entry in enumerate(book)]
    coded = {i: [nearest(found[p], books[p]) for p in range(16)] for i, found in parts.items()}
    numbers = ",".join(str(c) for book in books for entry in book for c in entry)
    return ({i: ("".join(f"{n:02x}" for _, n in found), sum(e for e, _ in found)) for i, found in coded.items()},
            hashlib.sha256(numbers.encode()).hexdigest())


@CASES
def test_codes_match_plain_integers(spark, scratch, case):
    folder = folder_of(case, spark, scratch)
    rows = stored(spark, folder)
    codes, digest = plain_codes(rows)
    errors = defaultdict(int)
    for r in rows:
        errors[r.label] += codes[r.vec_id][1]
    found = queries.vectors_as_codes(spark, folder).collect()
    assert {(r.vec_id, r.code, r.error, r.label_error, r.codebooks_sha256) for r in found} == {
        (r.vec_id, *codes[r.vec_id], errors[r.label], digest) for r in rows}
    assert len(found) == len(rows)


def test_dot_products_of_large_numbers_are_exact():
    most = vectors.largest_integer(7)
    rng = np.random.default_rng(1)
    one, two = (np.vstack([rng.integers(-most, most, (20, 7)), np.full((1, 7), most), np.full((1, 7), -most)]) for _ in range(2))
    exact = one.astype(object) @ two.T.astype(object)
    assert (vector_codes.dot_products(one, two) == exact).all()
    assert max(np.abs(limb).max() for limb in vector_codes.limbs(one, 26)) <= 2 ** 25
    away = ((one[:, None].astype(object) - two[None].astype(object)) ** 2).sum(axis=2)
    best, error = vector_codes.nearest(one, two)
    assert error.tolist() == away.min(axis=1).tolist() and best.tolist() == [list(row).index(min(row)) for row in away]


def test_huge_entries_count_as_the_largest_allowed(spark, scratch):
    folder = made_up(spark, scratch, [(i, [s * 3e38] * 20, 1) for i, s in enumerate([1, -1, 1, 0])])
    assert [r.error for r in queries.vectors_as_codes(spark, folder).collect()] == [0] * 4
    assert queries.whitened_vectors(spark, folder).count() == 4


@CASES
def test_whitening_matches_a_plain_eigendecomposition(spark, scratch, case):
    folder = folder_of(case, spark, scratch)
    rows = stored(spark, folder)
    values = np.array([np.floor(256 * np.array(r.embedding, float)) for r in rows])
    distinct = np.unique(values, axis=0)
    count, sums = len(distinct), distinct.sum(axis=0)
    strength, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    strength, axes = strength[::-1], axes[:, ::-1]
    expected = (values - sums / count) @ axes[:, :4] / np.sqrt(strength[:4])
    exact = {r.vec_id: sum(int(count * c - s) ** 2 for c, s in zip(v, sums)) for r, v in zip(rows, values)}
    found = queries.whitened_vectors(spark, folder).collect()
    assert len(found) == 4 * len(rows)
    place = {r.vec_id: i for i, r in enumerate(rows)}
    signs = np.sign([sum(r.whitened * expected[place[r.vec_id], c] for r in found if r.component == c + 1) for c in range(4)])
    for r in found:
        c = r.component - 1
        assert r.n == count and r.deviation == exact[r.vec_id] and r.identity_error < 1e-9
        assert r.whitened == pytest.approx(signs[c] * expected[place[r.vec_id], c], abs=1e-8)
        assert r.explained == pytest.approx(strength[c] / strength.sum(), rel=1e-9)


@pytest.mark.parametrize("values", [np.eye(5), np.zeros((3, 4)), np.repeat(np.arange(12.0).reshape(3, 4), 3, axis=0),
                                    np.random.default_rng(2).normal(size=(40, 9)) * 10.0 ** np.arange(9)])
def test_updates_keep_the_eigendecomposition(values):
    found, half = None, len(values) // 2
    for rows in (values[:half], values[half:]):
        found = whitening.extended(found, len(rows), rows.sum(axis=0), rows - rows.mean(axis=0))
    centred = values - values.mean(axis=0)
    products, size = centred.T @ centred, values.shape[1]
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(size), atol=1e-12)
    assert np.allclose(found.vectors * found.values @ found.vectors.T, products, atol=1e-12 * max(1, products.max()))
    assert (np.diff(found.values) >= 0).all()


def true_neighbours(rows, k=5):
    """For each query, all its cosines with other vectors, the nearest first."""
    rows = [r for r in rows if any(r.embedding)]
    matrix = np.array([r.embedding for r in rows], float)
    ids, lengths = np.array([r.vec_id for r in rows]), np.sqrt((matrix ** 2).sum(axis=1))
    out = {}
    for i in np.flatnonzero(ids % 50 == 0):
        scores = (matrix * matrix[i]).sum(axis=1) / (lengths * lengths[i])
        order = [j for j in np.lexsort([ids, -scores.round(12)]) if ids[j] != ids[i]]
        out[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return out


@pytest.mark.parametrize("case", ["sf0.01", "sf0.1", "odd", "made up"])
def test_nearest_vectors_are_found(spark, scratch, case):
    folder = folder_of(case, spark, scratch)
    true = true_neighbours(stored(spark, folder))
    found = defaultdict(list)
    for r in sorted(queries.nearest_vectors(spark, folder).collect()):
        assert r.score == pytest.approx(dict(true[r.query_id])[r.vec_id], abs=1e-12)
        found[r.query_id].append((r.rank, -r.score, r.vec_id))
    assert set(found) == set(true)
    hits = 0
    for query, rows in found.items():
        assert [rank for rank, *_ in rows] == [1, 2, 3, 4, 5] and rows == sorted(rows)
        hits += len({i for *_, i in rows} & {i for i, _ in true[query][:5]})
    assert hits >= 0.9 * 5 * len(true)


def test_copies_are_found_by_the_smallest_ids(spark, scratch):
    folder = made_up(spark, scratch, odd_rows())
    found = queries.nearest_vectors(spark, folder).where("query_id = 200").orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 201, 202, 203, 204] and {r.score for r in found} == {found[0].score}


def test_a_crowded_partition_is_searched_in_cells(spark, scratch, monkeypatch):
    rows = odd_rows()
    whole = {(r.query_id, r.rank, r.vec_id) for r in queries.nearest_vectors(spark, made_up(spark, scratch, rows)).collect()}
    monkeypatch.setattr(neighbours, "CELL_ROWS", 7)
    split = queries.nearest_vectors(spark, scratch).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in split} == whole and len(split) == len(whole)


def test_partitions_compared_by_different_tasks_are_all_searched(spark, scratch):
    rng = np.random.default_rng(6)
    folder = made_up(spark, scratch, [(i, rng.normal(size=8).tolist(), 1) for i in range(2000)])
    true = true_neighbours(stored(spark, folder))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = queries.nearest_vectors(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r.vec_id in {i for i, _ in true[r.query_id][:5]} for r in found) >= 0.9 * 5 * len(true)


def test_queries_unlike_the_other_vectors_find_their_neighbours(spark, scratch):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(30, 8))
    rows = [(i, (rng.normal(size=8) if i % 50 == 0 else centres[i % 30] + 0.1 * rng.normal(size=8)).tolist(), 1) for i in range(3000)]
    folder = made_up(spark, scratch, rows)
    true = true_neighbours(stored(spark, folder))
    found = queries.nearest_vectors(spark, folder).collect()
    assert sum(r.vec_id in {i for i, _ in true[r.query_id][:5]} for r in found) >= 0.9 * 5 * len(true)


def test_partitions_of_a_graph_are_balanced():
    rng = np.random.default_rng(3)
    centres = np.eye(8)[np.arange(800) % 8]
    near = neighbours.unit(centres + 0.1 * rng.normal(size=(800, 8)))
    links = neighbours.nearest_links(near, 0, 800, 10)
    parts = neighbours.balanced_partition(links, 8)
    assert np.bincount(parts).tolist() == [100] * 8
    assert (parts[links] == parts[:, None]).mean() > 0.95


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(50, [1.0, 2.0], 1)]])
def test_empty_and_single_vectors(spark, scratch, rows):
    folder = made_up(spark, scratch, rows)
    assert queries.nearest_vectors(spark, folder).count() == queries.whitened_vectors(spark, folder).count() == 0
    assert queries.vectors_as_codes(spark, folder).count() == sum(v is not None for _, v, _ in rows)
