"""Small table operators: slices, lookups, set operations on logs, sorting and paging."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import cases
from freightdesk.operators import tables
from freightdesk.operators.changes import (
    concat_logs,
    keys_except,
    last_changes,
    rows_for_keys,
    union_changes,
    union_distinct,
)
from freightdesk.operators.merge import conform, delete_cascade, match_rows
from freightdesk.operators.tables import (
    label_costs,
    page,
    select_where,
    sorted_by,
    union_with_all,
)
from freightdesk.plans.loads import load_documents
from freightdesk.presets import CARDS


def test_select_where_and_all(spark):
    df = spark.createDataFrame([(1, 3), (2, None), (3, 1)], "id int, cost_id int")
    assert [r["id"] for r in select_where(df, "cost_id", 3).collect()] == [1]
    assert select_where(df, "cost_id", None).count() == 3


def test_label_costs_keeps_every_line(spark):
    lines = spark.createDataFrame([(1, 3), (2, None), (3, 9)], "id int, cost_id int")
    names = spark.createDataFrame([(3, "delivery"), (1, "usage")], "cost_id int, cost_name string")
    got = {r["id"]: r["cost_name"] for r in label_costs(lines, names).collect()}
    assert got == {1: "delivery", 2: None, 3: None}


def test_sorted_and_paged(spark):
    df = spark.createDataFrame([("b", 2), (None, 1), ("a", 3), ("a", 1)], "name string, n int")
    assert [tuple(r) for r in sorted_by(df, ["name", "n"]).collect()] == [
        ("a", 1), ("a", 3), ("b", 2), (None, 1)]
    got = page(df, [F.col("name").asc_nulls_first(), "n"], 1, 2).collect()
    assert [(r["position"], r["name"], r["n"]) for r in got] == [(2, "a", 1), (3, "a", 3)]
    with pytest.raises(ValueError):
        page(df, [], 0, 1)


def test_a_page_far_back_reads_only_its_own_files(spark, monkeypatch):
    monkeypatch.setattr(tables, "FRONT_ROWS", 10)
    rows = spark.range(1000).selectExpr("id % 500 AS n", "id")
    found = page(rows, ["n", "id"], 700, 40)
    assert sorted((r.position, r.n) for r in found.collect()) == [(p, (p - 1) // 2) for p in range(701, 741)]
    assert page(rows, ["n", "id"], 5000, 40).count() == 0


def test_log_set_operations(spark):
    ins = spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")
    upd = spark.createDataFrame([(2, "y"), (3, "z"), (3, "z")], "id long, v string")
    assert sorted(r["id"] for r in keys_except(upd, ins, "id").collect()) == [3]
    assert union_changes(ins, upd).count() == 5
    assert union_distinct(ins, upd).count() == 3
    assert sorted(r["id"] for r in rows_for_keys(upd, ins, "id").collect()) == [2]
    merged = concat_logs([ins, upd.select("id")])
    assert merged.count() == 5 and merged.filter("v IS NULL").count() == 3
    assert last_changes(None, "bills", "id", "U", spark).count() == 0


def test_union_with_all(spark):
    df = spark.createDataFrame([("SrcTableZ",), ("SrcTableZ",)], "src_table string")
    assert sorted(r[0] for r in union_with_all(df).collect()) == ["</>", "SrcTableZ"]


def test_match_rows_marks_matches(spark):
    t = spark.createDataFrame([(1,), (2,)], "k int")
    s = spark.createDataFrame([(2, "a")], "k int, v string")
    got = {r["k"]: r["__matched"] for r in match_rows(t, s, ["k"]).collect()}
    assert got == {1: False, 2: True}


def test_delete_cascade_keeps_orphans(spark):
    parents = spark.createDataFrame([(1,), (2,)], "pid long")
    children = spark.createDataFrame([(10, 1), (11, 2), (12, 9), (13, None)], "cid long, pid long")
    ids = spark.createDataFrame([(1,)], "pid long")
    left_p, left_c, log = delete_cascade(parents, children, ids, "pid", "pid", "cid", "p", "c")
    assert [r["pid"] for r in left_p.collect()] == [2]
    assert sorted(r["cid"] for r in left_c.collect()) == [11, 12, 13]
    assert sorted(tuple(r) for r in log.collect()) == [("c", 10), ("p", 1)]


def test_conform_converts_by_target_type(spark):
    staged = spark.createDataFrame([("A ", "15.05.2012 9:05", " ")], cases.STAGE)
    row = conform(staged, cases.header_spec()).first()
    assert row["doc_no"] == "A " and row["created_at"].hour == 9 and row["status"] is None


def test_load_documents_with_a_made_up_mapping(spark):
    # Made-up card mapping and rows for the test.
    rules = spark.createDataFrame(
        [(1, "SrcTableNK", "num", "cards", "card_num", None, True, False, 1, None),
         (2, "SrcTableNK", "created", "cards", "card_date", None, False, False, 2, None),
         (3, "SrcTableNK", "state", "cards", "card_state", None, False, True, None, None)],
        "rule_id int, src_table string, src_field string, dst_table string, dst_field string, "
        "parent_table string, id_field boolean, update_field boolean, actual_field smallint, "
        "cost_id int")
    cards = spark.createDataFrame([(7, "K1", "Открыта", None)],
                                  "card_id long, card_num string, card_state string, "
                                  "card_date timestamp_ntz")
    staged = spark.createDataFrame(
        [("k1 ", "02.06.2012", "Закрыта"), ("K2", "01.06.2012", "Открыта"),
         ("K3", "01.06.2012", "Испорчена")], "num string, created string, state string")
    result = load_documents(CARDS, staged, rules, cards)
    log = sorted(tuple(r) for r in result.changes.select("card_num", "op").collect())
    assert log == [("K1", "U"), ("K2", "I")]
    table = {r["card_num"]: (r["card_id"], r["card_state"])
             for r in result.tables["cards"].collect()}
    assert table == {"K1": (7, "Закрыта"), "K2": (8, "Открыта")}
