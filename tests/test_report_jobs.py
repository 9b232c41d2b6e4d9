"""Report-file jobs against a brute-force reading of report_records in Python."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from freightdesk.plans import reports

FOOTER = "\nИтого"


@pytest.fixture(scope="module")
def files(sf001):
    """{path: (header names, [(record_no, text)])} decoded with Python's codec."""
    con = duckdb.connect()
    rows = con.execute("SELECT file_path, record_no, record FROM "
                       f"read_parquet('{sf001}/report_records.parquet')").fetchall()
    out = {}
    for path, no, rec in rows:
        text = bytes(rec).decode("cp1251", errors="replace")
        head, data = out.setdefault(path, [None, []])
        if no == 0:
            out[path][0] = text
        else:
            data.append((no, text))
    return out


def reason(text):
    if text == "\n":
        return "blank"
    if FOOTER in text:
        return "footer"
    if "\n\t" in text:
        return "empty_first_cell"
    return None


def kind(path):
    return path.split("/inbox/")[1].split("/")[0]


def kept(data):
    return [(no, t.replace("\n", "").split("\t")) for no, t in data if reason(t) is None]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_headers(spark, sf001, files):
    want = Counter()
    for path, (head, _) in files.items():
        names = head.split("\t")
        for i, n in enumerate(names):
            want[(path, kind(path), i + 1, n, names.count(n) > 1)] += 1
    assert rows(reports.report_headers(spark, sf001)) == want


def test_noise(spark, sf001, files):
    want = Counter((p, no, reason(t)) for p, (_, d) in files.items() for no, t in d if reason(t))
    assert rows(reports.report_noise_records(spark, sf001)) == want


def test_malformed(spark, sf001, files):
    want = Counter()
    for path, (head, data) in files.items():
        names = head.split("\t")
        if len(set(names)) < len(names):
            want[(path, "duplicate_header", 0)] += 1
        k = kept(data)
        wide = [no for no, f in k if len(f) > len(names)]
        if wide:
            want[(path, "wide_record", min(wide))] += 1
        long_ = [no for no, f in k if any(len(x) > 255 for x in f)]
        if long_:
            want[(path, "overlong_cell", min(long_))] += 1
    assert rows(reports.malformed_report_files(spark, sf001)) == want


def test_overlong_cells(spark, sf001, files):
    want = Counter()
    for path, (head, data) in files.items():
        names = head.split("\t")
        for no, f in kept(data):
            for i, x in enumerate(f):
                if len(x) > 255:
                    want[(path, no, i + 1, names[i] if i < len(names) else None, len(x))] += 1
    assert rows(reports.overlong_report_cells(spark, sf001)) == want


def test_layouts(spark, sf001, files):
    groups = {}
    for path, (head, _) in files.items():
        groups.setdefault((kind(path), head), []).append(path)
    want = Counter((k, h.replace("\t", " | "), len(p), min(p)) for (k, h), p in groups.items())
    assert rows(reports.report_layouts(spark, sf001)) == want


def test_missing_fields(spark, sf001, files):
    con = duckdb.connect()
    rules = con.execute("SELECT rule_id, trim(src_table), trim(src_field) FROM "
                        f"read_parquet('{sf001}/field_rules.parquet')").fetchall()
    sources = {"bill": "SrcTableBill", "vpu": "SrcTableVPU", "nk": "SrcTableNK", "z": "SrcTableZ"}
    want = Counter()
    for path, (head, _) in files.items():
        names = {n.strip(" ") for n in head.split("\t")}
        for rid, src, field in rules:
            if src == sources.get(kind(path)) and field not in names:
                want[(path, rid, field)] += 1
    assert rows(reports.missing_mapped_fields(spark, sf001)) == want


def test_unreadable_files_name_the_repeated_column(spark):
    rows = [("/bill/a.txt", 0, "no\tname\tno"), ("/bill/b.txt", 0, "no"), ("/bill/b.txt", 1, "\n1\t2"), ("/bill/c.txt", 0, "no")]
    text = spark.createDataFrame(rows, "file_path string, record_no int, text string")
    found = {(r.file_path, r.reason, r.first_record, r.column_name) for r in reports.unreadable_files(text).collect()}
    assert found == {("/bill/a.txt", "duplicate_header", 0, "no"), ("/bill/b.txt", "wide_record", 1, None)}
