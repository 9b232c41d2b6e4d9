"""Report reading: noise records, embedded line feeds, short and wide records, headers."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from freightdesk.session import materialize
from freightdesk.sources import reports as R
from freightdesk.sources.tables import overlong_cells_guard

HEADER = "doc\tnote\tamount"


def records(spark, path, lines):
    """Rows of ``report_records`` for one made-up file: header, then LF-led records."""
    rows = [(path, 0, bytearray(HEADER.encode("cp1251")))]
    for i, text in enumerate(lines, start=1):
        rows.append((path, i, bytearray(text.encode("cp1251"))))
    return spark.createDataFrame(rows, R.RECORD_SCHEMA)


# Made-up report records for the tests.
CASE = ["\nA1\t\"x\t1,5", "\n\t\t3", "\nA2\tl1\nl2\t2", "\nA3", "\nИтого\t\t9", "\n"]


def test_records_to_cells(spark):
    text = R.decoded(records(spark, "/exchange/inbox/bill/x.txt", CASE))
    got = {(r["record_no"], r["column_name"]): r["value"] for r in R.cells(
        R.named_records(text)).collect()}
    assert got[(1, "doc")] == "A1" and got[(1, "note")] == '"x' and got[(1, "amount")] == "1,5"
    assert got[(3, "note")] == "l1l2"
    assert got[(4, "doc")] == "A3" and got[(4, "note")] is None and got[(4, "amount")] is None
    assert {k[0] for k in got} == {1, 3, 4}
    noise = {r["record_no"]: r["reason"] for r in R.noise_records(text).collect()}
    assert noise == {2: "empty_first_cell", 5: "footer", 6: "blank"}


def test_wide_record_and_duplicate_header_bar_the_file(spark):
    wide = records(spark, "/exchange/inbox/bill/wide.txt", ["\nA\tb\tc\td"])
    dup = spark.createDataFrame(
        [("/exchange/inbox/bill/dup.txt", 0, bytearray("a\tb\ta".encode("cp1251"))),
         ("/exchange/inbox/bill/dup.txt", 1, bytearray("\n1\t2\t3".encode("cp1251")))],
        R.RECORD_SCHEMA)
    text = R.decoded(wide.unionByName(dup))
    bad = {(r["file_path"], r["reason"], r["first_record"]) for r in
           R.malformed_files(text).collect()}
    assert bad == {("/exchange/inbox/bill/wide.txt", "wide_record", 1),
                   ("/exchange/inbox/bill/dup.txt", "duplicate_header", 0)}
    audit = R.header_audit(R.headers(text)).filter("file_path like '%dup%'").collect()
    assert sorted((r["position"], r["is_duplicate"]) for r in audit) == [
        (1, True), (2, False), (3, True)]


def write_report(folder, name, header, rows, footer=True):
    """Write a windows-1251 CRLF report file, as a desk export would."""
    body = header + "\r\n" + "".join(r + "\r\n" for r in rows)
    if footer:
        body += "Итого\t\t" + str(len(rows)) + "\r\n"
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(body.encode("cp1251"))
    return path


def test_file_round_trip_in_several_splits(spark, scratch):
    # Made-up waybill rows with Cyrillic text and the numero sign.
    rows = [f"ЭА{i:06d}\tПримечание №{i}\t{i},5" for i in range(3000)]
    write_report(scratch, "bill_20120101_a.txt", "Номер\tПримечание\tСумма", rows)
    moved = [f"{i},5\tЭА{i:06d}\tПримечание №{i}" for i in range(10)]
    write_report(scratch, "bill_20120102_b.txt", "Сумма\tНомер\tПримечание", moved)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        cells = R.read_report(spark, scratch).cache()
        assert spark.read.text(scratch).rdd.getNumPartitions() > 2
        got = cells.filter("file_path like '%_a.txt'").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by = {(r["record_no"], r["column_name"]): r["value"] for r in got}
    assert len(by) == 3 * 3000
    assert by[(1, "Номер")] == "ЭА000000" and by[(3000, "Сумма")] == "2999,5"
    assert by[(42, "Примечание")] == "Примечание №41"
    other = cells.filter("file_path like '%_b.txt' and record_no = 2").collect()
    assert {r["column_name"]: r["value"] for r in other}["Номер"] == "ЭА000001"


def test_strict_read_names_the_duplicate_column(spark, scratch):
    write_report(scratch, "bill_dup.txt", "a\tb\ta", ["1\t2\t3"], footer=False)
    with pytest.raises(Exception, match="duplicate column a"):
        R.read_report(spark, scratch).collect()


def python_cells(folder):
    """Brute-force parse of report_records with Python's codec, as the spec describes."""
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_path, record_no, record FROM "
                       f"read_parquet('{folder}/report_records.parquet')").fetchall()
    heads, data = {}, {}
    for path, no, rec in rows:
        text = bytes(rec).decode("cp1251", errors="replace")
        if no == 0:
            heads[path] = text.split("\t")
        else:
            data.setdefault(path, []).append((no, text))
    out = Counter()
    for path, names in heads.items():
        kept = []
        for no, text in data.get(path, []):
            if text == "\n" or "\nИтого" in text or "\n\t" in text:
                continue
            kept.append((no, text.replace("\n", "").split("\t")))
        if len(set(names)) < len(names) or any(len(f) > len(names) for _, f in kept):
            continue
        for no, fields in kept:
            for i, name in enumerate(names):
                out[(path, no, i + 1, name, fields[i] if i < len(fields) else None)] += 1
    return out


def test_read_report_cells_matches_brute_force(spark, sf001):
    from freightdesk.plans.reports import read_report_cells

    got = Counter(tuple(r) for r in read_report_cells(spark, sf001).collect())
    assert got == python_cells(sf001)


def test_width_check_finds_each_cell_once(spark):
    """The check of cell widths must not search the headers again for every column."""
    named = materialize(spark.createDataFrame(
        [("f", 1, ["a", "b", "d"], ["1", "x" * 255]), ("g", 1, ["b", "a"], ["2", "3"])],
        "file_path string, record_no int, names array<string>, fields array<string>"))
    staged = overlong_cells_guard(R.by_name(named, ["b", "a", "c", "d"]), columns=["b", "a", "c", "d"])
    assert sorted(map(tuple, staged.collect())) == [("f", 1, "x" * 255, "1", None, None), ("g", 1, "2", "3", None, None)]
    assert staged._jdf.queryExecution().optimizedPlan().toString().count("array_position") == 1
    with pytest.raises(Exception, match="cell longer than 254 characters in column b"):
        overlong_cells_guard(R.by_name(named, ["b", "a"]), 254, ["b", "a"]).collect()
