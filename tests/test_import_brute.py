"""Imports against brute-force imports in plain Python, or SQL over rows parsed in plain Python."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import compare as C
from freightdesk.plans import imports


def parse_files(folder, kind):
    """Accepted files' staged rows as dicts, with Python's codec and plain string ops."""
    con = duckdb.connect()
    recs = con.execute("SELECT file_path, record_no, record FROM "
                       f"read_parquet('{folder}/report_records.parquet') "
                       f"WHERE contains(file_path, '/{kind}/')").fetchall()
    rules = con.execute("SELECT rule_id, trim(src_table), trim(src_field), trim(dst_field), "
                        "id_field, update_field, actual_field FROM "
                        f"read_parquet('{folder}/field_rules.parquet') ORDER BY rule_id").fetchall()
    files = {}
    for path, no, rec in recs:
        files.setdefault(path, {})[no] = bytes(rec).decode("cp1251", errors="replace")
    return files, rules, con


def staged_rows(files, source_fields):
    rows = []
    for path, recs in files.items():
        names = recs[0].split("\t")
        kept = []
        for no, text in sorted(recs.items()):
            if no == 0 or text == "\n" or "\nИтого" in text or "\n\t" in text:
                continue
            kept.append(text.replace("\n", "").split("\t"))
        bad = len(set(names)) < len(names) or any(len(f) > len(names) for f in kept) or any(
            len(x) > 255 for f in kept for x in f)
        trimmed = {n.strip(" ") for n in names}
        if bad or any(s not in trimmed for s in source_fields):
            continue
        for f in kept:
            rows.append({n: (f[i] if i < len(f) else None) for i, n in enumerate(names)})
    return rows


def norm(v):
    return v.rstrip(" ").lower()


def key(v):
    return norm(v) if v is not None and v.strip(" ") else None


def brute_import(folder, kind, source, table, num_col, spoiled):
    files, all_rules, con = parse_files(folder, kind)
    rules = [r for r in all_rules if r[1] == source]
    fields = list(dict.fromkeys(r[2] for r in rules))
    num = next(r[2] for r in rules if r[4])
    ver = next(r[2] for r in rules if r[6] == 2)
    status = next(r[2] for r in rules if r[5] and "state" in r[3])
    rows = staged_rows(files, fields)
    groups = {}
    for r in rows:
        if r.get(num) is not None and r.get(ver) is not None:
            groups.setdefault(norm(r[num]), []).append(r)
    latest = [r for g in groups.values() for r in g if r[ver] == max(x[ver] for x in g)]
    stored = con.execute(f"SELECT {num_col} FROM read_parquet('{folder}/{table}.parquet')").fetchall()
    stored_keys = {key(s) for (s,) in stored} - {None}
    log = Counter()
    for r in latest:
        st = r.get(status)
        if st is None or norm(st) == spoiled:
            continue
        if key(r[num]) not in stored_keys:
            value = r[num][:255] if r[num].strip(" ") else None
            log[(value, "I")] += 1
    staged_keys = {key(r.get(num)) for r in rows} - {None}
    for (s,) in stored:
        if key(s) in staged_keys:
            log[(s, "U")] += 1
    return log


@pytest.mark.parametrize("kind,source,table,num_col,spoiled,fn", [
    ("nk", "SrcTableNK", "cards", "card_num", "испорчена", imports.import_card_reports),
    ("z", "SrcTableZ", "requests", "request_num", "испорчен", imports.import_request_reports),
])
def test_import_matches_brute_force(spark, sf001, kind, source, table, num_col, spoiled, fn):
    got = Counter(tuple(r) for r in fn(spark, sf001).collect())
    assert got == brute_import(sf001, kind, source, table, num_col, spoiled)


@pytest.mark.parametrize("kind,source,sql,stage,fn", [
    ("vpu", "SrcTableVPU", "load_statements", "statement_stage", imports.import_statement_reports),
    ("bill", "SrcTableBill", "load_waybills", "bill_stage", imports.import_waybill_reports),
])
def test_import_matches_sql_over_plainly_parsed_rows(spark, sf001, kind, source, sql, stage, fn):
    files, all_rules, _ = parse_files(sf001, kind)
    rows = staged_rows(files, list(dict.fromkeys(r[2] for r in all_rules if r[1] == source)))
    con = C.duck(sf001, ["bills", "bill_cars", "statements", "statement_costs"])
    columns = pq.read_schema(f"{sf001}/{stage}.parquet").names
    con.register(stage, pa.table({c: pa.array([r.get(c) for r in rows], pa.string()) for c in columns}))
    got, want = C.spark_rows(fn(spark, sf001)), C.oracle_rows(con, C.read_sql(sql))
    assert want and C.same_multiset(got, want), C.diff(got, want)


def test_all_imports_report_the_steps_of_each(spark, sf001):
    found = {(r.kind, r.table_name, r.operation): r for r in imports.import_all_reports(spark, sf001).collect()}
    for kind, table, fn in (("nk", "cards", imports.import_card_reports), ("vpu", "statements", imports.import_statement_reports)):
        log = fn(spark, sf001)
        if "table_name" in log.columns:
            log = log.filter(log.table_name == table)
        assert found[kind, table, "I"].rows_affected == log.filter("op = 'I'").count()
        assert found[kind, table, "I"].error is None
    assert len(found) == 10
