"""Whole loads: inserted rows, surrogate ids, change logs, reruns, streams and plans."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

import compare as C
from freightdesk.operators import merge
from freightdesk.plans import costs, imports, reports, statements, waybills
from freightdesk.plans.context import waybill_job
from freightdesk.plans.history import tables_after
from freightdesk.streaming import jobs as streams

TABLES = ["bill_stage", "statement_stage", "bills", "bill_cars", "statements",
          "statement_costs", "field_rules", "cost_names"]
ID_FREE = {
    "insert_new_waybills": (waybills.insert_new_waybills, "bill_id"),
    "insert_new_statements": (statements.insert_new_statements, "statement_id"),
    "insert_statement_costs": (statements.insert_statement_costs, "cost_line_id"),
    "insert_wagons": (waybills.insert_wagons, "bill_car_id"),
}
STORED_ID = {
    "insert_new_waybills": ("bills", "bill_id"),
    "insert_new_statements": ("statements", "statement_id"),
    "insert_statement_costs": ("statement_costs", "cost_line_id"),
    "insert_wagons": ("bill_cars", "bill_car_id"),
}


@pytest.fixture(scope="module")
def duck(sf001):
    return C.duck(sf001, TABLES)


def test_assign_bill_ids_gap_free(spark, sf001, duck):
    ids = sorted(r["bill_id"] for r in waybills.assign_bill_ids(spark, sf001).collect())
    top = duck.execute("SELECT max(bill_id) FROM bills").fetchone()[0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_load_summary_matches_change_log(spark, sf0001):
    job = waybill_job(spark, sf0001)
    result = waybills.run_waybill_load(job)
    log = Counter((r["table_name"], r["op"]) for r in result.changes.collect())
    steps = {s.step_no: s for s in result.steps}
    assert all(s.error is None for s in result.steps)
    assert log[("bills", "I")] == steps[1].rows_affected
    assert log[("bill_cars", "I")] == steps[3].rows_affected
    assert log[("bills", "U")] <= steps[2].rows_affected
    written, _ = tables_after(job.kind, job.header, job.child, result.extra["folder"])
    assert written.count() == job.header.count() + steps[1].rows_affected
    assert written.select("bill_id").distinct().count() == written.count()


def test_rerun_inserts_only_null_keys(spark, sf0001):
    rows = waybills.rerun_waybill_load(spark, sf0001).collect()
    for r in rows:
        if r["table_name"] == "bills" and r["op"] == "I":
            assert r["bill_num"] is None or r["dep_st"] is None
        if r["table_name"] == "bill_cars":
            assert r["car_num"] is None
    updated = [(r["bill_num"], r["dep_st"]) for r in rows if r["op"] == "U"]
    assert updated


def test_second_run_updates_every_matching_row_once(spark, sf0001):
    job = waybill_job(spark, sf0001)
    first = waybills.run_waybill_load(job)
    bills, cars = tables_after(job.kind, job.header, job.child, first.extra["folder"])
    again = waybill_job(spark, sf0001)
    again.tables["bills"], again.tables["bill_cars"] = bills, cars
    second = waybills.run_waybill_load(again, write=False)
    staged = job["bill_stage"].select(
        F.when(F.trim("bill_no") != "", F.lower(F.rtrim("bill_no"))).alias("k"),
        F.trim("dep_station").try_cast("int").alias("st")).distinct()
    matched = bills.join(staged, (F.lower(F.rtrim("bill_num")) == F.col("k")) &
                         (F.col("dep_st") == F.col("st")), "left_semi")
    want = Counter((r["bill_num"], r["dep_st"]) for r in matched.collect())
    got = Counter((r["bill_num"], r["dep_st"]) for r in second.changes.collect()
                  if r["op"] == "U")
    assert got == want
    assert {s.step_no: s.rows_affected for s in second.steps}[2] == sum(want.values())


def test_bad_value_fails_only_its_step(spark, sf0001):
    job = waybill_job(spark, sf0001)
    # Made-up corrupt cell: a wagon count that is not a number, in every staged row.
    staged = job["bill_stage"].withColumn("wagon_count", F.lit("many"))
    result = waybills.run_waybill_load(job, staged, write=False)
    steps = {s.step_no: s for s in result.steps}
    assert steps[1].error is not None and steps[1].rows_affected == 0
    assert steps[2].error is not None
    assert steps[3].error is None


def test_import_equals_load_of_staged_reports(spark, sf001):
    staged = reports.stage_waybill_reports(spark, sf001)
    job = waybill_job(spark, sf001)
    direct = waybills.run_waybill_load(job, staged, write=False).changes
    via = imports.import_waybill_reports(spark, sf001)
    assert Counter(map(tuple, direct.collect())) == Counter(map(tuple, via.collect()))


def test_streams_end_where_batch_jobs_are(spark, sf0001):
    a = Counter(map(tuple, streams.stream_report_records(spark, sf0001).collect()))
    b = Counter(map(tuple, reports.read_report_cells(spark, sf0001).collect()))
    assert a == b
    c = Counter(map(tuple, streams.stream_latest_waybill_state(spark, sf0001).collect()))
    d = Counter(map(tuple, waybills.latest_waybill_versions_typed(spark, sf0001).collect()))
    assert c == d


def test_fee_quantiles_within_rank_error(spark, sf001, duck):
    got = {r["cost_id"]: r for r in costs.approx_fee_quantiles(spark, sf001).collect()}
    groups = duck.execute("SELECT cost_id, list(amount ORDER BY amount) FROM statement_costs "
                          "WHERE cost_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1").fetchall()
    assert set(got) == {g for g, _ in groups}
    for cid, amounts in groups:
        n = len(amounts)
        assert got[cid]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == got[cid][col]]
            assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_distinct_wagons_within_error(spark, sf001, duck):
    got = {r["car_owner_okpo"]: r for r in costs.approx_distinct_wagons_per_owner(
        spark, sf001).collect()}
    exact = dict(((k, (n, d)) for k, n, d in duck.execute(
        "SELECT car_owner_okpo, count(*), count(DISTINCT car_num) FROM bill_cars GROUP BY 1"
    ).fetchall()))
    assert set(got) == set(exact)
    for k, (n, d) in exact.items():
        assert got[k]["rows"] == n
        if d == 0:
            assert got[k]["wagons"] == 0
        else:
            assert abs(got[k]["wagons"] - d) <= 0.1 * d


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [waybills.latest_waybill_versions, waybills.update_waybills,
                                reports.read_report_cells, costs.label_cost_lines,
                                statements.unpivot_statement_fees, reports.conversion_errors])
def test_plans_stay_in_the_jvm(spark, sf0001, fn):
    text = plan_text(fn(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_latest_pick_is_not_a_window(spark, sf0001):
    text = plan_text(waybills.latest_waybill_versions(spark, sf0001))
    assert "Window" not in text
    df = spark.read.parquet(sf0001 + "/bill_stage.parquet")
    scan = plan_text(df.select("bill_no").filter(F.col("bill_no").isNotNull()))
    assert "PushedFilters: [IsNotNull(bill_no)]" in scan


def test_replay_leaves_untouched_waybills_alone(spark, sf001):
    out = imports.import_reports_in_file_order(spark, sf001)
    staged = reports.stage_waybill_reports(spark, sf001).select(
        F.when(F.trim("bill_no") != "", F.lower(F.rtrim("bill_no"))).alias("k"),
        F.trim("dep_station").try_cast("int").alias("st")).distinct()
    job = waybill_job(spark, sf001)
    wagons = job.child.groupBy("bill_id").agg(F.count(F.lit(1)).alias("wagons"))
    stored = job.header.join(wagons, "bill_id", "left").select(
        "bill_num", "dep_st", "bill_state", "bill_create_date",
        F.coalesce("wagons", F.lit(0)).cast("bigint").alias("wagons"))

    def untouched(df):
        keyed = df.filter(F.col("bill_num").isNotNull() & (F.trim("bill_num") != "")
                          & F.col("dep_st").isNotNull())
        return keyed.join(staged, (F.lower(F.rtrim("bill_num")) == F.col("k")) &
                          (F.col("dep_st") == F.col("st")), "left_anti")

    got = Counter(map(tuple, untouched(out).collect()))
    want = Counter(map(tuple, untouched(stored).collect()))
    assert got == want and sum(want.values()) > 0


def test_a_load_reads_its_batch_once_for_each_use(spark, sf0001):
    """Neither new headers nor new wagons need a second scan for rows without a key."""
    job = waybills.waybill_job(spark, sf0001)
    batch, bills, cars = job["bill_stage"], job["bills"], job["bill_cars"]
    latest = merge.latest_rows(batch, job.spec, status=True)
    once = latest._jdf.queryExecution().executedPlan().toString().count("FileScan")
    for found, stored in ((merge.insert_candidates(batch, bills, job.spec, latest), 1),
                          (merge.child_candidates(batch, bills, cars, job.spec, latest=latest), 2)):
        assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == once + stored
