"""Exact and near copies, and placement on shards."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from conftest import data_dir
from pyspark.sql import functions as F

from freightdesk.llm import digests, queries, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, keep_id string"


def made_up(spark, rows):
    """A table with extra columns, one of them called like a result column."""
    return spark.createDataFrame([(i, t, "en", "x") for i, t in rows], SCHEMA)


def plain_print(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=2):
    """The smallest id that links lead to, found by comparing all pairs."""
    values = np.array(list(prints.values()), np.uint64)
    ids = list(prints)
    first = list(range(len(ids)))

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    for i in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= bits):
            a, b = root(i), root(int(j))
            if a != b:
                first[max(a, b, key=lambda k: ids[k])] = min(a, b, key=lambda k: ids[k])
    return {ids[i]: ids[root(i)] for i in range(len(ids))}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicate_groups_match_all_pairs(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    prints = {r.doc_id: plain_print(r.text) for r in docs.collect()}
    groups = plain_groups(prints)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, None), (3, ""), (4, " \n"), (7, "Word"), (7, "word"), (None, "word"), (9, "a b " * 60_000), (8, "a b " * 60_000)]
    found = simhash.near_duplicates(made_up(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == {5: 3, 3: 3, 4: 3, 7: 7, None: 7, 9: 8, 8: 8}
    assert simhash.near_duplicates(made_up(spark, [])).count() == 0


def test_near_copies_go_whatever_their_ids(spark):
    rows = [(5, "unlike the rest"), (3, "some words here"), (5, "Some words here"), (None, "some words here"), (7, "other"), (7, "OTHER"), (None, "alone")]
    kept = sorted((r.doc_id or 0, r.text.lower()) for r in simhash.without_near_duplicates(made_up(spark, rows)).collect())
    assert kept == [(0, "alone"), (3, "some words here"), (5, "unlike the rest"), (7, "other")]


def test_shards_keep_every_link(spark):
    rng = np.random.default_rng(3)
    far = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    near = far[:900] ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64))
    chain = np.cumsum(np.uint64(3) << np.arange(0, 60, 2, dtype=np.uint64))
    values = np.unique(np.concatenate([far, near, chain]))
    tree = simhash.numbered(simhash.plan(values[::10], 30, 2))
    parts = list(simhash.routed(tree, values, 2))
    assert len(parts) > 5
    edges = np.concatenate([e for _, part in parts for e in simhash.stars(np.sort(part), 2)])
    place, first = {int(v): i for i, v in enumerate(values)}, np.arange(len(values))
    simhash.join(first, *(np.array([place[int(v)] for v in edges[:, k]]) for k in (0, 1)))
    groups = plain_groups(dict(enumerate(values.tolist())))
    assert first.tolist() == [groups[i] for i in range(len(values))]


def new_index(spark, scratch):
    return digests.open_index(spark, f"digests_{uuid.uuid4().hex}", f"{scratch}/index", 4)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_copies_match_grouping_by_text(spark, scratch, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub("[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    expected = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).digest())
                for text, ids in groups.items() for i in ids}
    found = digests.deduplicate(docs, new_index(spark, scratch)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in found} == expected


def test_index_persists_over_batches_and_repeated_runs(spark, scratch):
    index = new_index(spark, scratch)
    first = made_up(spark, [(5, "a  b"), (6, "a\nb"), (6, "a\nb"), (5, "a b"), (7, None), (8, ""), (None, "c")])
    decided = [sorted(map(str, digests.deduplicate(first, index).collect())) for _ in range(2)]
    assert decided[0] == decided[1]
    kept = Counter(r.doc_id for r in digests.deduplicate(first, index).collect() if r.kept)
    assert kept == {5: 1, 7: 1, None: 1}
    assert [r.doc_id for r in digests.without_copies(first, index).select("doc_id").collect()].count(5) == 1
    later = digests.without_copies(made_up(spark, [(1, "a b"), (2, "new")]), index)
    assert [(r.doc_id, r.text, r.keep_id) for r in later.collect()] == [(2, "new", "x")]
    again = digests.open_index(spark, f"{index.table}_again", f"{scratch}/index", 4)
    assert digests.deduplicate(made_up(spark, [(3, "new")]), again).first().keep_id == 2
    assert digests.deduplicate(made_up(spark, []), index).count() == 0


def test_index_joins_without_shuffling_the_index(spark, scratch):
    index = new_index(spark, scratch)
    known = spark.table(index.table)
    plan = known.join(known.withColumnRenamed("keep_id", "other").hint("merge"), "digest")._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_slots_are_shared_equally_and_mostly_stay():
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert set(Counter(before).values()) <= {100, 101}
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * 1009
    backwards = sharding.lookup_table(names[::-1], 1009)
    assert [names[a] for a in before] == [names[::-1][b] for b in backwards]
    for shards, slots in (([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 3)):
        with pytest.raises(ValueError):
            sharding.lookup_table(shards, slots)


def test_rows_are_placed_by_key(spark, scratch):
    rows = spark.createDataFrame([(i % 500, "old") for i in range(1000)] + [(None, "old")] * 2, "id long, shard string")
    placed = sharding.place(rows, "id", ["a", "b", "c"], 101)
    found = placed.collect()
    owners = sharding.lookup_table(["a", "b", "c"], 101)
    assert len(found) == 1002 and all(r.shard == "abc"[owners[r.slot]] for r in found)
    assert len({(r.id, r.shard) for r in found}) == 501
    sharding.write_shards(placed, f"{scratch}/shards", 2)
    assert spark.read.parquet(f"{scratch}/shards").groupBy("shard").count().count() == 3
    assert sharding.place(rows.limit(0), "id", ["a"], 101).count() == 0


def test_whole_documents_reach_their_shards(spark, scratch):
    docs = made_up(spark, [(1, "a"), (1, "a"), (2, None), (None, "b")])
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = queries.document_shards(spark, scratch)
    assert Counter(found.select(docs.columns).collect()) == Counter(docs.collect())
    assert {r.shard for r in found.collect()} <= set(queries.SHARDS)
    made_up(spark, []).write.parquet(f"{scratch}/none/documents.parquet")
    assert queries.document_shards(spark, f"{scratch}/none").count() == 0


def test_a_text_with_very_many_copies_is_split(spark, scratch):
    """Half of the rows are empty texts; with large joins only, no task gets most of them."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.files.maxPartitionBytes": "64k", "spark.sql.files.openCostInBytes": "16k"}
    before = {k: spark.conf.get(k) for k in settings}
    docs = spark.range(40_000).selectExpr("id AS doc_id", "IF(id % 2 = 0, '', CAST(id AS STRING)) AS text")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = digests.deduplicate(docs, new_index(spark, scratch)).where("group_size > 1")
        tasks = Counter(r.task for r in found.select("doc_id", F.spark_partition_id().alias("task")).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(tasks.values()) == 20_000 and max(tasks.values()) < 8_000
