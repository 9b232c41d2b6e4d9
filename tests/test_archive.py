"""Jobs over the report archive, and repairs of stored tables, against plain Python and SQL."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

import compare as C
from freightdesk.plans import archive, imports, statements, waybills
from freightdesk.plans.context import statement_job, waybill_job
from freightdesk.plans.history import keep_by_id, with_changes, write_deleted, write_inserted, write_updated
from freightdesk.session import output_root
from test_import_brute import parse_files

NUMBERS = {"bill": ("bill_no", "doc_created", "bill_status"), "vpu": ("stmt_no", "stmt_created", "stmt_status"),
           "nk": ("Номер карточки", "Дата создания карточки", "Состояние"),
           "z": ("Номер заявки", "Дата создания заявки", "Состояние заявки")}


def kept_records(folder, kind):
    """Each file's data records as dicts, split by plain string operations."""
    files, *_ = parse_files(folder, kind)
    for path, records in files.items():
        names = records.pop(0).split("\t")
        for text in records.values():
            if text != "\n" and "\nИтого" not in text and "\n\t" not in text:
                fields = text.replace("\n", "").split("\t")
                yield path, names, {n: fields[i] if i < len(fields) else None for i, n in enumerate(names)}


def time_of(text):
    for pattern in ("%d.%m.%Y", "%d.%m.%Y %H:%M", "%d.%m.%Y %H:%M:%S"):
        try:
            return dt.datetime.strptime((text or "").strip(" "), pattern)
        except ValueError:
            pass
    return None


def test_state_history_matches_plain_python(spark, sf001):
    accepted = {r.file_path for r in imports.import_summary_by_file(spark, sf001).where("accepted").collect()}
    states = defaultdict(dict)
    for kind, (number, version, state) in NUMBERS.items():
        for path, _, r in kept_records(sf001, kind):
            if path in accepted and (r[number] or "").strip(" ") and (r[state] or "").strip(" ") and time_of(r[version]):
                times = states[kind, r[number].rstrip(" ").lower()]
                times[time_of(r[version])] = max(times.get(time_of(r[version]), ""), r[state].rstrip(" ").lower())
    expected = set()
    for key, times in states.items():
        starts = [t for i, t in enumerate(sorted(times)) if not i or times[sorted(times)[i - 1]] != times[t]]
        expected |= {(*key, t, end, times[t]) for t, end in zip(starts, [*starts[1:], None])}
    found = archive.document_state_history(spark, sf001).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_column_profile_matches_plain_python(spark, sf001):
    bad = {r.file_path for r in spark.read.parquet(f"{sf001}/report_records.parquet").select("file_path").distinct().collect()}
    summary = {r.file_path: r.reasons or "" for r in imports.import_summary_by_file(spark, sf001).collect()}
    bad = {p for p in bad if set(summary[p].split(", ")) & {"duplicate_header", "wide_record", "overlong_cell"}}
    texts, files = defaultdict(list), defaultdict(set)
    for kind in NUMBERS:
        for path, names, r in kept_records(sf001, kind):
            for n in names if path not in bad else ():
                files[kind, n.strip(" ")].add(path)
                texts[kind, n.strip(" ")] += [r[n]] if (r[n] or "").strip(" ") else []
    found = {(r.kind, r.column_name): r for r in archive.report_column_profile(spark, sf001).collect()}
    assert set(found) == set(files)
    for key, r in found.items():
        cells = texts[key]
        assert (r.files, r.filled, r.distinct_values) == (len(files[key]), len(cells), len(set(cells)))
        assert r.max_length == (max(map(len, cells)) if cells else None)
        times = all(time_of(c) for c in cells)
        assert (r.fits == "timestamp_ntz") == (times and bool(cells))
    assert found["bill", "bill_no"].mapped and not found["bill", "remark"].mapped


def test_documents_without_a_row_are_explained(spark, sf0001):
    found = archive.documents_not_imported(spark, sf0001).collect()
    summary = {r.file_path: r.accepted for r in imports.import_summary_by_file(spark, sf0001).collect()}
    named = defaultdict(set)
    for kind, (number, *_) in NUMBERS.items():
        for path, names, r in kept_records(sf0001, kind):
            if names.count(number) == 1 and (r[number] or "").strip(" "):
                named[kind, r[number].rstrip(" ").lower()].add(path)
    assert len({(r.kind, r.doc_key) for r in found}) == len(found) > 0
    for r in found:
        files = named[r.kind, r.doc_key]
        assert r.first_file == min(files) and (r.reason == "rejected_file") == (not any(summary[f] for f in files))
        assert r.reason != "spoiled" or r.kind != "bill"


def made_up_waybills(spark, folder, link_from):
    """Waybills with few different keys and wagons with few different numbers."""
    rng = random.Random(4)
    whole = waybill_job(spark, link_from)
    bills = [(i, rng.choice(["A", "a ", "B", " ", None]), rng.choice([1, 2, None]), rng.choice([None, dt.datetime(2012, 1, 1), dt.datetime(2012, 2, 1)]))
             for i in range(1, 60)]
    cars = [(i, rng.randint(1, 70), rng.choice([None, 1, 2, 3])) for i in range(1, 300)]
    for name, rows, schema in (("bills", bills, "bill_id long, bill_num string, dep_st int, bill_create_date timestamp_ntz"),
                               ("bill_cars", cars, "bill_car_id long, bill_id long, car_num int")):
        table = spark.createDataFrame(rows, schema).join(whole[name].limit(0).drop(*[c.split()[0] for c in schema.split(", ")[1:]]),
                                                         schema.split()[0], "left")
        table.select(whole[name].columns).write.parquet(f"{folder}/{name}.parquet")
    os.symlink(f"{link_from}/field_rules.parquet", f"{folder}/field_rules.parquet")


def newest_run(spark, label):
    root = output_root(spark)
    return max((f"{root}/{d}" for d in os.listdir(root) if d.startswith(label)), key=os.path.getmtime)


def test_merged_waybills_keep_every_wagon(spark, sf0001, scratch):
    made_up_waybills(spark, scratch, sf0001)
    found = C.spark_rows(waybills.merge_duplicate_waybills(spark, scratch))
    expected = C.oracle_rows(C.duck(scratch, ["bills", "bill_cars"]), C.read_sql("merge_duplicate_waybills"))
    assert C.same_multiset(found, expected), C.diff(found, expected)
    assert {(r[0], r[2]) for r in found} == {("bills", "D"), ("bill_cars", "D"), ("bill_cars", "U")}
    run, job = newest_run(spark, "merge-waybills"), waybill_job(spark, scratch)
    after = f"{scratch}/after"
    for name, id_col in (("bills", "bill_id"), ("bill_cars", "bill_car_id")):
        with_changes(job[name], id_col, f"{run}/{name}").write.parquet(f"{after}/{name}.parquet")
    os.symlink(f"{sf0001}/field_rules.parquet", f"{after}/field_rules.parquet")
    assert waybills.merge_duplicate_waybills(spark, after).count() == 0
    numbers = lambda folder: {tuple(r) for r in spark.read.parquet(f"{folder}/bill_cars.parquet").select("car_num").distinct().collect()}
    assert numbers(after) == numbers(scratch)


def test_corrected_fees_agree_with_the_staged_ones(spark, sf0001, scratch):
    assert statements.correct_fee_lines(spark, sf0001).count()
    run, job = newest_run(spark, "correct-fees"), statement_job(spark, sf0001)
    for name in ("statements", "statement_stage", "field_rules"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")
    with_changes(job.child, "cost_line_id", f"{run}/statement_costs").write.parquet(f"{scratch}/statement_costs.parquet")
    assert statements.fee_line_drift(spark, scratch).count() == 0
    assert statements.correct_fee_lines(spark, scratch).count() == 0


def test_changes_reach_a_table_kept_by_id_without_moving_it(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "'old' AS state")
    name = f"kept_{os.path.basename(scratch).replace('-', '_')}"
    kept = keep_by_id(rows, "id", name, f"{scratch}/kept", 8)
    for taken in ((name, f"{scratch}/other"), (f"{name}_2", f"{scratch}/kept")):
        with pytest.raises(AnalysisException):
            keep_by_id(rows.limit(0), "id", *taken, 8)
    write_inserted(spark.createDataFrame([(1000, "new")], "id long, state string"), kept, scratch)
    write_updated(spark.range(0, 1000, 2).selectExpr("id", "'even' AS state"), kept, "id", ["state"], scratch)
    write_deleted(spark.range(900, 1000).toDF("id"), "id", scratch)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        now = with_changes(kept, "id", scratch)
        plan = now._jdf.queryExecution().executedPlan().toString()
        assert dict(now.groupBy("state").count().collect()) == {"even": 450, "old": 450, "new": 1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lines = plan.split("Initial Plan")[-1].splitlines()
    at = next(i for i, line in enumerate(lines) if f".{name}" in line and "Scan" in line)
    indent = lambda line: len(line) - len(line.lstrip(" :+-"))
    above = [line for i, line in enumerate(lines[:at]) if all(indent(line) < indent(x) for x in lines[i + 1:at + 1])]
    assert any("SortMergeJoin" in line for line in above) and not any("Exchange" in line for line in above)


def test_a_shared_cost_id_stops_the_load(spark, sf0001, scratch):
    """A header rule that shares a fee's cost id is a finding, and so stops every load of its source."""
    rules = spark.read.parquet(f"{sf0001}/field_rules.parquet")
    rules.selectExpr(*[("IF(rule_id = 332, 1, cost_id) AS cost_id" if c == "cost_id" else c) for c in rules.columns]).write.parquet(
        f"{scratch}/field_rules.parquet")
    for name in ("statements", "statement_costs", "statement_stage"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")
    with pytest.raises(ValueError, match="share cost id"):
        statements.load_statements(spark, scratch)
