"""Loads of staged batches, the import summary and the replay of statement files."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from freightdesk.plans import batches, imports, reports, waybills
from freightdesk.plans.context import card_job, waybill_job
from freightdesk.sources.tables import stage

STEPS = [("bill", "bills", "I"), ("bill", "bills", "U"), ("bill", "bill_cars", "I"), ("nk", "cards", "I"),
         ("nk", "cards", "U"), ("vpu", "statements", "I"), ("vpu", "statements", "U"),
         ("vpu", "statement_costs", "I"), ("z", "requests", "I"), ("z", "requests", "U")]


def test_outcome_of_every_load(spark, sf0001):
    found = {(r.kind, r.table_name, r.operation): r for r in batches.load_all_batches(spark, sf0001).collect()}
    assert set(found) == set(STEPS) and not any(r.failed for r in found.values())
    log = batches.load_cards(spark, sf0001).groupBy("op").count().collect()
    inserted = found["nk", "cards", "I"].rows_affected
    assert dict(log) == {"I": inserted, "U": found["nk", "cards", "U"].rows_affected - inserted} or inserted == 0


def test_inserted_cards_are_latest_unspoiled_ones(spark, sf0001):
    staged = spark.read.parquet(f"{sf0001}/card_stage.parquet").collect()
    key = lambda text: text.rstrip(" ").lower() if text and text.strip(" ") else None
    stored = {key(r.card_num) for r in spark.read.parquet(f"{sf0001}/cards.parquet").collect()}
    latest = {}
    for r in staged:
        if r.card_num is not None and r.card_date is not None:
            group = r.card_num.rstrip(" ").lower()
            latest[group] = max(latest.get(group, ""), r.card_date)
    expected = sorted(str(key(r.card_num)) for r in staged if r.card_num is not None and r.card_date is not None
                      and latest[r.card_num.rstrip(" ").lower()] == r.card_date and r.card_state is not None
                      and r.card_state.rstrip(" ").lower() != "испорчена"
                      and (key(r.card_num) is None or key(r.card_num) not in stored))
    found = batches.load_cards(spark, sf0001).filter("op = 'I'").collect()
    assert sorted(str(key(r.card_num)) for r in found) == expected


def test_unusable_batch_fails_every_step_of_its_load(spark, sf0001, monkeypatch):
    whole = batches.staged_batch

    def without_a_column(job):
        return whole(job).drop("Сумма по карточке") if job.kind.folder == "nk" else whole(job)

    monkeypatch.setattr(batches, "staged_batch", without_a_column)
    found = batches.load_all_batches(spark, sf0001).collect()
    assert {r.kind for r in found if r.failed} == {"nk"} and len(found) == 10
    assert all("Сумма по карточке" in r.error and r.rows_affected == 0 for r in found if r.failed)


def test_step_outcomes_are_written_beside_the_tables(spark, sf0001):
    result = batches.load_staged(card_job(spark, sf0001))
    written = spark.read.parquet(f"{result.extra['folder']}/steps").drop("load")
    assert sorted(written.collect()) == sorted(result.summary(spark).collect())


def test_audit_lists_the_values_that_the_update_changes(spark, sf0001):
    before = {r.bill_id: r for r in waybill_job(spark, sf0001).header.collect()}
    updated = waybills.update_waybills(spark, sf0001)
    expected = {(r.bill_id, c): (before[r.bill_id][c] is None, r[c] is None) for r in updated.collect()
                for c in updated.columns if before[r.bill_id][c] != r[c]}
    found = {(r.bill_id, r.column_name): r for r in waybills.waybill_update_audit(spark, sf0001).collect()}
    assert set(found) == set(expected)
    for k, r in found.items():
        assert r.change == {(True, False): "filled", (False, True): "blanked", (False, False): "changed"}[expected[k]]
        assert (r.old_value is None, r.new_value is None) == expected[k]


def test_import_summary_agrees_with_quarantine_and_staging(spark, sf001):
    found = {r.file_path: r for r in imports.import_summary_by_file(spark, sf001).collect()}
    records = spark.read.parquet(f"{sf001}/report_records.parquet")
    assert set(found) == {r[0] for r in records.select("file_path").distinct().collect()}
    reasons = {}
    for r in reports.malformed_report_files(spark, sf001).collect():
        reasons.setdefault(r.file_path, set()).add(r.reason)
    missing = dict(map(tuple, reports.missing_field_list(spark, sf001).collect()))
    for path in missing:
        reasons.setdefault(path, set()).add("missing_field")
    staged = dict(map(tuple, reports.stage_waybill_reports(spark, sf001).groupBy("file_path").count().collect()))
    for path, r in found.items():
        assert r.reasons == (", ".join(sorted(reasons[path])) if path in reasons else None)
        assert (r.accepted, r.missing) == (path not in reasons, missing.get(path))
        if r.kind == "bill":
            assert r.rows_staged == staged.get(path, 0)


def test_long_paths_can_be_staged(spark, scratch):
    batch = spark.createDataFrame([("p" * 300, "a")], "file_path string, cell string")
    assert spark.read.parquet(stage(batch, f"{scratch}/staged", columns=["cell"])).count() == 1
    with pytest.raises(Exception, match="longer than 255"):
        stage(batch.withColumn("cell", F.col("file_path")), f"{scratch}/overlong", columns=["cell"])
    with pytest.raises(Exception, match="already exists"):
        stage(batch, f"{scratch}/staged", columns=["cell"])


def test_batches_can_be_staged_at_once(spark, scratch):
    def staged(number):
        batch = spark.createDataFrame([(str(number),)], "cell string")
        return reports.stage_batch(spark, scratch, "bill", batch, ["cell"], f"{scratch}/run-{number}").first()[0]

    with ThreadPoolExecutor(6) as threads:
        assert list(threads.map(staged, range(12))) == [str(n) for n in range(12)]
    assert staged(12) == reports.current_batch(spark, scratch, "bill").first()[0] == "12"


def test_statement_files_are_replayed_in_order(spark, sf001, scratch):
    """One report comes twice; the copy with the later date in its name has made-up states."""
    for name in ("statements", "statement_costs", "statement_stage", "field_rules"):
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch}/{name}.parquet")
    accepted = imports.import_summary_by_file(spark, sf001).filter("accepted AND kind = 'vpu'").agg(F.min("file_path")).first()[0]
    records = spark.read.parquet(f"{sf001}/report_records.parquet").filter(F.col("file_path") == accepted).collect()
    states = ("Подписана", "Оплачена", "Закрыта", "Создана")

    def copy(name, state):
        for r in records:
            text = bytes(r.record).decode("cp1251")
            for old in states:
                text = text.replace(old, state)
            yield f"/vpu/{name}.txt", r.record_no, bytearray(text.encode("cp1251"))

    for late in ("a", "b"):
        early = "b" if late == "a" else "a"
        rows = [*copy(f"{late}_20120101", "Late"), *copy(f"{early}_20110101", "Early")]
        spark.createDataFrame(rows, "file_path string, record_no int, record binary").write.mode("overwrite").parquet(
            f"{scratch}/report_records.parquet")
        found = {r.pu_state for r in imports.replay_statements_in_file_order(spark, scratch).collect()}
        assert "Late" in found and "Early" not in found


def test_noise_report_needs_no_shuffle(spark, sf0001):
    plan = reports.report_noise_records(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
