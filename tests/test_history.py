"""Targets read as their base table with the changes of several loads applied."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from freightdesk.plans import imports
from freightdesk.plans.context import waybill_job
from freightdesk.plans.history import (
    load_outcomes,
    tables_after,
    with_changes,
    write_changes,
    write_inserted,
    write_updated,
)
from freightdesk.plans.loads import run_load
from freightdesk.streaming import jobs as streams


def contents(table):
    return sorted(map(repr, table.collect()))


def test_changes_apply_in_order_and_leave_the_base_alone(spark, scratch):
    base = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id long, state string, note string")
    one = spark.createDataFrame([(3, "c")], "id long, state string")
    write_inserted(one, base, scratch, 0)
    write_updated(spark.createDataFrame([(1, "a1"), (3, "c1")], "id long, state string"), base, "id", ["state"], scratch, 0)
    write_inserted(None, base, scratch, 1)
    write_updated(spark.createDataFrame([(1, None)], "id long, state string"), base, "id", ["state"], scratch, 1)
    state = lambda loads: sorted(map(tuple, with_changes(base, "id", scratch, loads).collect()))
    assert state(0) == [(1, "a", "x"), (2, "b", "y")]
    assert state(1) == [(1, "a1", "x"), (2, "b", "y"), (3, "c1", None)]
    assert state(2) == [(1, None, "x"), (2, "b", "y"), (3, "c1", None)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_updated(None, base, "id", ["state"], scratch, 1)
    assert state(2) != state(1)
    write_updated(None, base, "id", ["state"], scratch, 1, "overwrite")  # repeated, and failed this time
    assert state(2) == state(1)


def test_written_changes_give_the_tables_of_the_load(spark, sf0001, scratch):
    job = waybill_job(spark, sf0001)
    result = run_load(job.kind, job.spec, job["bill_stage"], job.header, job.child)
    write_changes(result, scratch)
    bills, cars = tables_after(job.kind, job.header, job.child, scratch)
    assert contents(bills) == contents(result.tables["bills"].select(*bills.columns))
    assert contents(cars) == contents(result.tables["bill_cars"].select(*cars.columns))
    rows = sum(spark.read.parquet(f"{scratch}/bill_cars/{d}").count() for d in os.listdir(f"{scratch}/bill_cars"))
    assert rows == cars.count() - job.child.count()


def test_outcomes_of_all_loads_are_read_with_their_folders(spark, sf0001, scratch):
    assert load_outcomes(spark, scratch).collect() == []
    job = waybill_job(spark, sf0001)
    result = run_load(job.kind, job.spec, job["bill_stage"], job.header, job.child)
    write_changes(result, f"{scratch}/first+second load")
    result.steps[2].error = "made up for the test"
    write_changes(result, f"{scratch}/first+second load", 1)
    write_changes(result, f"{scratch}/stream/tables/00003", 12)
    found = load_outcomes(spark, scratch)
    assert {(r.folder, r.load, r.error) for r in found.where("step_no = 3").collect()} == {
        ("first+second load", 0, None), ("first+second load", 1, "made up for the test"),
        ("stream/tables/00003", 12, "made up for the test")}
    one = found.where("folder = 'first+second load' AND load = 1").drop("folder", "load")
    assert contents(one) == contents(result.summary(spark))


def test_import_stream_merges_its_tables_now_and_then(spark, sf0001, scratch, monkeypatch):
    """Files that arrive one by one give the same tables, merged or not."""
    records = spark.read.parquet(f"{sf0001}/report_records.parquet").filter("file_path LIKE '%/bill/%'")
    numbered = imports.numbered_in_file_order(records.select("file_path").distinct())
    files = [r.file_path for r in numbered.orderBy("import_no").collect()]
    job = waybill_job(spark, sf0001)
    found = []
    for every in (2, 100):
        monkeypatch.setattr(streams, "MERGE_EVERY", every)
        run = f"{scratch}/{every}"
        for n, path in enumerate([*files[:3], "none"]):
            streams.import_turn(spark, sf0001, run, records.filter(records.file_path == path), n)
        _, _, bills, cars = streams.targets_before(job, run, len(files[:3]) + 1)
        found.append((contents(bills), contents(cars)))
        assert os.path.exists(f"{run}/tables/00001") == (every == 2)
    assert found[0] == found[1]
    assert found[0][0] != contents(job.header)
