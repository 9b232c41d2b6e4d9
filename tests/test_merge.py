"""Insert, update, children, cost lines, ids and net changes on small made-up tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

import cases
from freightdesk.operators.changes import net_changes
from freightdesk.operators.ids import assign_ids
from freightdesk.operators.merge import (
    apply_updates,
    child_candidates,
    insert_candidates,
    insert_children,
    insert_cost_lines,
    insert_new,
    new_rows,
    update_matches,
)
from freightdesk.plans.context import waybill_job
from freightdesk.sources.tables import append_rows
from freightdesk.spec import FieldRule, LoadSpec, TableSpec

M1_ROWS = [
    ("A", "28.05.2012", "open"), ("A", "02.06.2012", "open"),
    ("B", "01.06.2012", "open"), ("B", "01.06.2012", "open"),
    ("C", "01.06.2012", "open"), ("C", "03.06.2012", "spoiled"),
    ("D", None, "open"),
    ("E", "", "open"),
    (None, "01.06.2012", "open"),
    ("", "01.06.2012", "open"),
]


def empty_target(spark, schema=cases.HEADER):
    return spark.createDataFrame([], schema)


def inserted(spark, order):
    staged = spark.createDataFrame(M1_ROWS, cases.STAGE)
    out = insert_new(staged, empty_target(spark), cases.header_spec(order), 0)
    return sorted(((r["doc_no"], r["created_at"]) for r in out.collect()),
                  key=lambda t: (t[0] is not None, t[0] or "", str(t[1])))


def test_insert_text_order(spark):
    got = inserted(spark, "text")
    d = dt.datetime
    assert got == [(None, d(2012, 6, 1)), ("A", d(2012, 5, 28)), ("B", d(2012, 6, 1)),
                   ("B", d(2012, 6, 1)), ("E", None)]


def test_insert_typed_order(spark):
    got = inserted(spark, "typed")
    d = dt.datetime
    assert got == [(None, d(2012, 6, 1)), ("A", d(2012, 6, 2)), ("B", d(2012, 6, 1)),
                   ("B", d(2012, 6, 1))]


def test_rows_without_a_key_are_spread_over_tasks(spark):
    """Most rows lack a key; the join reads each side once and no task gets most of them."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    rows = spark.range(4000).select(F.when(F.col("id") % 10 == 0, F.col("id")).cast("int").alias("key"), "id")
    stored = spark.createDataFrame([(n,) for n in range(0, 4000, 20)] + [(None,)], "key long")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        new = new_rows(rows, stored, ["key"])
        assert new._jdf.queryExecution().executedPlan().toString().count("Range (") == 1
        found = new.select("key", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r.key for r in found if r.key is not None) == list(range(10, 4000, 20))
    tasks = [r.task for r in found if r.key is None]
    assert len(tasks) == 3600 and max(map(tasks.count, set(tasks))) < 2 * 3600 / 8


def test_blank_key_inserts_on_every_run(spark):
    staged = spark.createDataFrame(M1_ROWS, cases.STAGE)
    spec = cases.header_spec()
    first = insert_new(staged, empty_target(spark), spec, 0)
    target = append_rows(first, empty_target(spark))
    second = insert_new(staged, target, spec, 100)
    assert [r["doc_no"] for r in second.collect()] == [None]
    assert [r["doc_id"] for r in second.collect()] == [101]


def test_ids_are_gap_free_after_start(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").alias("x"))
    out = assign_ids(df, 41, "row_id").collect()
    assert sorted(r["row_id"] for r in out) == list(range(42, 1042))
    again = assign_ids(df, 41, "row_id")
    assert again.count() == 1000


def test_ids_stay_when_rows_are_read_in_other_partitions(spark):
    out = assign_ids(spark.range(0, 8000, numPartitions=5).select(F.col("id").alias("x")), 0, "row_id")
    setting = "spark.sql.leafNodeDefaultParallelism"
    read = []
    try:
        for cores in ("4", "16"):
            spark.conf.set(setting, cores)
            read.append(sorted(out.select("*").collect()))
    finally:
        spark.conf.unset(setting)
    assert read[0] == read[1]
    assert [r["row_id"] for r in read[0]] == list(range(1, 8001))


def test_reading_rows_with_ids_does_not_shuffle_them(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    limit = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as for rows that are too large to be sent
    try:
        rows = assign_ids(spark.range(0, 100, numPartitions=3).select(F.col("id").alias("x")), 0, "row_id")
        assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.row_id for r in rows.collect()) == list(range(1, 101))
    finally:
        spark.conf.set(setting, limit)


def test_bad_cell_counts_only_where_a_row_matches(spark):
    rules = cases.HEADER_RULES + (FieldRule(4, "Src", "place", "docs", "station", update=True),)
    spec = LoadSpec("Src", TableSpec("docs", cases.HEADER, "doc_id"), rules)
    target = spark.createDataFrame([(1, "A", None, None, "open")], cases.HEADER)
    stage = cases.STAGE + ", place string"
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        unmatched = spark.createDataFrame([("A", "01.06.2012", "open", "7"), ("X", "01.06.2012", "open", "bad")], stage)
        assert [r["station"] for r in update_matches(unmatched, target, spec).collect()] == [7]
        matched = spark.createDataFrame([("A", "01.06.2012", "open", "bad")], stage)
        with pytest.raises(Exception, match="bad"):
            update_matches(matched, target, spec).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize(("drop", "error"), [("key", "business-key"), ("version_role", "version")])
def test_mapping_without_a_role_is_rejected(drop, error):
    spec = cases.header_spec()
    rules = tuple(replace(r, **{drop: None}) for r in spec.rules)
    with pytest.raises(ValueError, match=error):
        replace(spec, rules=rules).check()


def test_update_overwrites_with_blank_and_counts_unchanged(spark):
    target = spark.createDataFrame(
        [(i + 1, n, None, None, "open") for i, n in enumerate("ABCD")], cases.HEADER)
    staged = spark.createDataFrame(
        [("A", "01.06.2012", "closed"), ("B", "01.06.2012", " "), ("C", "01.06.2012", "open"),
         ("X", "01.06.2012", "open")], cases.STAGE)
    spec = cases.header_spec()
    matches = update_matches(staged, target, spec)
    assert matches.count() == 3
    new = apply_updates(target, matches, "doc_id", ["status"])
    got = {r["doc_no"]: r["status"] for r in new.collect()}
    assert got == {"A": "closed", "B": None, "C": "open", "D": "open"}


def test_update_takes_latest_then_greatest_cells(spark):
    target = spark.createDataFrame([(1, "A", None, None, "open")], cases.HEADER)
    staged = spark.createDataFrame(
        [("A", "01.06.2012", "zzz"), ("A", "02.06.2012", "b"), ("A", "02.06.2012", "c"),
         ("A", None, "zzzz")], cases.STAGE)
    got = update_matches(staged, target, cases.header_spec()).collect()
    assert [r["status"] for r in got] == ["c"]


def test_children_only_unseen_latest(spark):
    spec = cases.child_spec()
    parent = spark.createDataFrame([(1, "A", None, None, "open")], cases.HEADER)
    child = spark.createDataFrame([(1, 1, 1, "stored")], cases.CHILD)
    staged = spark.createDataFrame(
        [("A", "02.06.2012", "open", "1", "a"), ("A", "02.06.2012", "open", "2", "b"),
         ("A", "01.06.2012", "open", "3", "c"), ("X", "02.06.2012", "open", "4", "d")],
        "doc string, created string, status string, item string, note string")
    out = insert_children(staged, parent, child, spec, 1).collect()
    assert [(r["line_id"], r["doc_id"], r["item"], r["note"]) for r in out] == [(2, 1, 2, "b")]


def _cost_case(spark, mode):
    spec = cases.cost_spec(mode)
    parent = spark.createDataFrame([(1, "A", None, None, "open")], cases.HEADER)
    lines = spark.createDataFrame([], cases.COSTS)
    staged = spark.createDataFrame(
        [("A", "01.06.2012", "open", "10,5", "0", "0,00", "", None)],
        "doc string, created string, status string, fee1 string, fee2 string, fee3 string, "
        "fee4 string, fee5 string")
    return spec, parent, lines, staged


def test_cost_lines_text_mode(spark):
    spec, parent, lines, staged = _cost_case(spark, "text")
    first = insert_cost_lines(staged, parent, lines, spec, 0)
    got = sorted(((r["cost_id"], r["amount"]) for r in first.collect()), key=lambda t: t[0])
    assert got == [(1, 10.5), (3, 0.0), (4, None)]
    stored = lines.unionByName(first)
    second = insert_cost_lines(staged, parent, stored, spec, 3)
    assert [(r["cost_id"], r["amount"]) for r in second.collect()] == [(4, None)]


def test_cost_lines_numeric_mode(spark):
    spec, parent, lines, staged = _cost_case(spark, "numeric")
    first = insert_cost_lines(staged, parent, lines, spec, 0)
    assert [(r["cost_id"], r["amount"]) for r in first.collect()] == [(1, 10.5)]
    second = insert_cost_lines(staged, parent, lines.unionByName(first), spec, 1)
    assert second.count() == 0


def test_spoiled_latest_inserts_no_cost_lines(spark):
    spec, parent, lines, _ = _cost_case(spark, "text")
    staged = spark.createDataFrame(
        [("A", "01.06.2012", "open", "1", "1", "1", "1", "1"),
         ("A", "02.06.2012", "Spoiled ", "2", "2", "2", "2", "2")],
        "doc string, created string, status string, fee1 string, fee2 string, fee3 string, "
        "fee4 string, fee5 string")
    assert insert_cost_lines(staged, parent, lines, spec, 0).count() == 0


def test_net_changes(spark):
    ins = spark.createDataFrame([(1,), (2,)], "id long")
    upd = spark.createDataFrame([(2,), (3,)], "id long")
    got = sorted((r["id"], r["op"]) for r in net_changes(ins, upd, "id").collect())
    assert got == [(1, "I"), (2, "I"), (3, "U")]
    only = net_changes(None, upd, "id").collect()
    assert sorted(r["op"] for r in only) == ["U", "U"]


def test_spec_rejects_shared_cost_ids():
    spec = cases.cost_spec()
    bad = LoadSpec(spec.source, spec.header, spec.rules + (
        spec.rules[-1].__class__(99, "Src", "fee9", "costs", "amount", parent_table="docs",
                                 cost_id=1),), child=spec.child, parent_id="doc_id")
    try:
        bad.check()
    except ValueError as e:
        assert "share cost id 1" in str(e)
    else:
        raise AssertionError("a mapping giving two fee columns one cost id must be rejected")


def test_joins_carry_only_the_cells_that_are_written(spark, sf0001):
    job = waybill_job(spark, sf0001)
    wagons = child_candidates(job["bill_stage"], job.header, job.child, job.spec)
    headers = insert_candidates(job["bill_stage"], job.header, job.spec)
    plans = [rows._jdf.queryExecution().executedPlan().toString() for rows in (wagons, headers)]
    assert ["consignor_name" in plan for plan in plans] == [False, True]
    assert ["loaded_weight_kg" in plan for plan in plans] == [True, False]
