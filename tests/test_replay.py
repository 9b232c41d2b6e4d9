"""Many imports in one pass against the same imports loaded one after another; all rows are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

import cases
from freightdesk.plans import replay as replays
from freightdesk.plans.history import LAST, tables_after, write_changes
from freightdesk.plans.imports import numbered
from freightdesk.plans.loads import run_load
from freightdesk.plans.replay import IMPORT
from freightdesk.plans.replay import replay as replay_imports
from freightdesk.presets import Kind
from freightdesk.spec import FieldRule

STATION = FieldRule(9, "Src", "station", "docs", "station", update=True)
LINES = Kind("docs", "docs", "Src", "docs", "doc_id", "lines", "line_id", "doc_id", dedupe=True,
             log_columns=("doc_no",), child_log_column="item")
COSTS = replace(LINES, child="costs", child_log_column="cost_id", dedupe=False)
KEYS = ["A", "a ", "B", "C", "D", "E", "F", "", None]
DATES = ["01.02.2012", "03.01.2012", "1.1.2012 9:05", None]


def made_up_imports(seed, fields, bad):
    """Rows of five imports; about one in ``bad`` numbers can't be converted."""
    rng = random.Random(seed)

    def number():
        return "1,2,3" if rng.random() < 1 / bad else rng.choice(["0", "7", " 12", "", None, "3"])

    rows = [(n, rng.choice(KEYS), rng.choice(DATES), rng.choice(["open", "late", "Spoiled "]), number(), *(number() for _ in fields))
            for n in range(1, 6) if n != 3 for _ in range(rng.randint(4, 14))]
    return rows + rows[::5], f"{IMPORT} int, doc string, created string, status string, station string, " + ", ".join(
        f"{f} string" for f in fields)


@pytest.mark.parametrize("kind,spec,fields,seed,bad", [
    (LINES, replace(cases.child_spec(), dedupe=True), ["item", "note"], 1, 12),
    (LINES, replace(cases.child_spec(), dedupe=True), ["item", "note"], 2, 10_000),
    (COSTS, cases.cost_spec(), [f"fee{i}" for i in range(1, 6)], 3, 40),
])
def test_one_pass_equals_one_import_after_another(spark, scratch, kind, spec, fields, seed, bad):
    spec = replace(spec, rules=(*spec.rules, STATION))
    rows, schema = made_up_imports(seed, fields, bad)
    staged = spark.createDataFrame(rows, schema)
    header = spark.createDataFrame([(5, "A", 1, None, "old"), (6, "B", 1, None, "old"), (7, "b", None, None, "old"),
                                    (8, None, 1, None, "old")], cases.HEADER)
    child = spark.createDataFrame([(3, 5, 7, None)] * (kind is LINES) + [(3, 5, 1, None), (4, 6, 2, 1.5)] * (kind is COSTS),
                                  cases.CHILD if kind is LINES else cases.COSTS)
    head, under, steps = header, child, []
    for n in range(1, 6):
        result = run_load(kind, spec, staged.where(F.col(IMPORT) == n).drop(IMPORT), head, under)
        steps += [(n, s.step_no, s.rows_affected, s.error is not None) for s in result.steps]
        write_changes(result, f"{scratch}/loop", n)
        head, under = tables_after(kind, header, child, f"{scratch}/loop", n + 1)
    imports = spark.range(1, 6).select(F.col("id").cast("int").alias(IMPORT))
    found = replay_imports(kind, spec, staged, imports, header, child, f"{scratch}/once").collect()
    assert sorted((r[IMPORT], r.step_no, r.rows_affected, r.error is not None) for r in found) == steps
    assert any(failed for *_, failed in steps) == (bad < 1000)
    for after in (4, LAST):
        tables = [tables_after(kind, header, child, f"{scratch}/{name}", after) for name in ("loop", "once")]
        for head, under in tables:
            ids = [r[0] for r in head.select("doc_id").collect()]
            assert len(set(ids)) == len(ids) and sorted(ids)[4:] == list(range(9, 5 + len(ids)))
        plain = [(head.drop("doc_id"), head.join(under, "doc_id").drop("doc_id", "line_id")) for head, under in tables]
        for one, other in zip(*plain):
            assert Counter(one.collect()) == Counter(other.collect())


@pytest.mark.parametrize("kind,spec,fields", [
    (LINES, replace(cases.child_spec(), dedupe=True), ["item", "note"]),
    (COSTS, cases.cost_spec(), [f"fee{i}" for i in range(1, 6)]),
])
def test_joins_send_no_rows_through_the_driver(spark, scratch, monkeypatch, kind, spec, fields):
    def written(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    rows, schema = made_up_imports(4, fields, 10_000)
    staged = written("staged", [(f"/{r[0]}.txt", *r[1:]) for r in rows], schema.replace(f"{IMPORT} int", "file_path string"))
    imports = written("imports", [(f"/{n}.txt", n) for n in range(1, 6)], f"file_path string, {IMPORT} int")
    header = written("header", [(5, "A", 1, None, "old")], cases.HEADER)
    child = written("child", [(3, 5, 7, None)], cases.CHILD if kind is LINES else cases.COSTS)
    plans, write = [], replays.materialize

    def recorded(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    monkeypatch.setattr(replays, "materialize", recorded)
    replay_imports(kind, replace(spec, rules=(*spec.rules, STATION)), numbered(staged, imports), imports, header, child,
                   f"{scratch}/run")
    assert sum("SortMergeJoin" in plan for plan in plans) == len(plans) == 7
    # Only the short list of written files, from which ids are counted, is broadcast.
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#", "".join(plans))) <= {"__file"}
