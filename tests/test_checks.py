"""Quarantine checks: cells that do not convert, and mappings that cannot load."""

from __future__ import annotations

from pyspark.sql import functions as F

from freightdesk.plans.reports import TARGETS
from freightdesk.sources import checks
from freightdesk.sources import reports as R
from freightdesk.sources.tables import Tables


def test_conversion_failures_name_cell_and_type(spark, sf0001):
    t = Tables(spark, sf0001)
    header = "bill_no\tdep_station\tdoc_created\tdep_freight\tbill_status"
    # Made-up corrupt cells for the test: a station with a letter, an impossible date,
    # a money cell with a thousands space, and a status (text, never fails).
    rows = [header, "\nЭА1\t12a\t31.02.2012\t1 234,5\tлюбой текст", "\nЭА2\t 7 \t01.02.2012\t1,5\t"]
    recs = spark.createDataFrame(
        [("/exchange/inbox/bill/2012/bill_20120101_x.txt", i, bytearray(r.encode("cp1251")))
         for i, r in enumerate(rows)], R.RECORD_SCHEMA)
    cells = R.cells(R.named_records(R.decoded(recs))).withColumn(
        "kind", R.kind_of(F.col("file_path")))
    got = {(r["record_no"], r["column_name"], r["value"], r["target_type"]) for r in
           checks.conversion_failures(cells, t["field_rules"], {n: t[n] for n in TARGETS})
           .collect()}
    assert got == {(1, "dep_station", "12a", "int"),
                   (1, "doc_created", "31.02.2012", "timestamp_ntz"),
                   (1, "dep_freight", "1 234,5", "double")}


def test_spec_findings(spark, sf0001):
    t = Tables(spark, sf0001)
    # A made-up broken mapping for the test.
    rules = spark.createDataFrame(
        [(1, "SrcX ", "a", "bills", "bill_num", None, True, False, 1, None),
         (2, "SrcX", "b", "bills", "no_such_column", None, False, False, None, None),
         (3, "SrcX", "c", "nowhere", "x", None, False, False, None, None),
         (4, "SrcX", "f1", "statement_costs", "amount", "bills", False, False, None, 5),
         (5, "SrcX", "f2", "statement_costs", "amount ", "bills", False, False, None, 5),
         (6, "SrcY", "k", "cards", "card_num", "", True, False, 1, None),
         (7, "SrcY", "v", "cards", "card_date", "", False, False, 2, None)],
        "rule_id int, src_table string, src_field string, dst_table string, dst_field string, "
        "parent_table string, id_field boolean, update_field boolean, actual_field smallint, "
        "cost_id int")
    got = {tuple(r) for r in checks.spec_findings(rules, {n: t[n] for n in TARGETS}).collect()}
    assert got == {("SrcX", 2, "unknown_column"), ("SrcX", 3, "unknown_table"),
                   ("SrcX", 4, "duplicate_cost_id"), ("SrcX", 5, "duplicate_cost_id"),
                   ("SrcX", None, "no_version")}


def test_missing_fields_listed_in_rule_order(spark, sf0001):
    t = Tables(spark, sf0001)
    recs = spark.createDataFrame(
        [("/exchange/inbox/z/2012/z_20120101_x.txt", 0,
          bytearray("Номер заявки \tГрузоотправитель".encode("cp1251")))], R.RECORD_SCHEMA)
    hdr = R.headers(R.decoded(recs))
    missing = checks.missing_fields(hdr, t["field_rules"])
    names = [r["src_field"] for r in missing.orderBy("rule_id").collect()]
    assert "Номер заявки" not in names and "Грузоотправитель" not in names
    assert "Дата создания заявки" in names
    line = checks.missing_list(missing).first()["missing"]
    assert line == ", ".join(names)
