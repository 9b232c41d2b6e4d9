"""The report-record stream over several micro-batches, in awkward arrival orders."""

from __future__ import annotations

import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from freightdesk.plans import imports
from freightdesk.plans.context import waybill_job
from freightdesk.sources import reports as R
from freightdesk.sources.tables import table_path
from freightdesk.streaming import jobs
from freightdesk.streaming.jobs import import_stream, import_turn, parse_record_stream, source_stream

F_PATH = "/exchange/inbox/bill/2012/bill_20120101_f.txt"
G_PATH = "/exchange/inbox/bill/2012/bill_20120102_g.txt"

# Made-up report records, split into arrival batches.
BATCHES = [
    [(F_PATH, 2, "\nA2\tx2"), (F_PATH, 3, "\nA3\tx3")],               # data before its header
    [(F_PATH, 0, "doc\tnote"), (G_PATH, 0, "doc\tnote"), (G_PATH, 1, "\nB1\ty1")],
    [(G_PATH, 2, "\nB2\ty2\textra"), (F_PATH, 1, "\nA1\tx1"), (F_PATH, 3, "\nA3\tx3")],
]


def write_batches(folder):
    for i, rows in enumerate(BATCHES):
        table = pa.table({
            "file_path": pa.array([r[0] for r in rows], pa.string()),
            "record_no": pa.array([r[1] for r in rows], pa.int32()),
            "record": pa.array([r[2].encode("cp1251") for r in rows], pa.binary()),
        })
        pq.write_table(table, os.path.join(folder, f"batch-{i:03d}.parquet"))
        time.sleep(1.1)


def batch_cells(spark):
    rows = [(p, n, bytearray(t.encode("cp1251"))) for b in BATCHES for p, n, t in b]
    text = R.decoded(spark.createDataFrame(rows, R.RECORD_SCHEMA), dedupe=True)
    bad = R.barred_files(R.malformed_files(text), [R.DUPLICATE_HEADER, R.WIDE_RECORD])
    return Counter(map(tuple, R.cells(R.named_records(text, exclude=bad)).collect()))


def test_stream_matches_batch_and_survives_restart(spark, scratch):
    src = os.path.join(scratch, "records")
    os.makedirs(src)
    write_batches(src)
    run = os.path.join(scratch, "run")
    got = Counter(map(tuple, parse_record_stream(spark, source_stream(spark, src, 1), run).collect()))
    want = batch_cells(spark)
    assert got == want
    assert {k[0] for k in got} == {F_PATH}
    assert got[(F_PATH, 3, 2, "note", "x3")] == 1
    again = parse_record_stream(spark, source_stream(spark, src, 1), run)
    assert Counter(map(tuple, again.collect())) == want


def test_waiting_files_are_taken_in_one_batch(spark, scratch):
    src = os.path.join(scratch, "records")
    os.makedirs(src)
    write_batches(src)
    sizes = []
    jobs.run_to_end(source_stream(spark, src), lambda batch, _: sizes.append(batch.count()), os.path.join(scratch, "progress"))
    assert sizes == [sum(map(len, BATCHES))]


def changes_of(spark, run):
    return Counter(map(tuple, spark.read.parquet(f"{run}/changes").drop("turn").collect()))


def test_waybill_import_stream_imports_each_file_once(spark, sf0001, scratch):
    source = table_path(sf0001, "report_records")
    for _ in range(2):
        import_stream(spark, sf0001, source_stream(spark, source), scratch)
    # A batch that was taken in before is skipped.
    import_turn(spark, sf0001, scratch, spark.read.parquet(source), 0)
    log = spark.read.parquet(f"{scratch}/imports").collect()
    assert {r["turn"] for r in log} == {1} and len({r["file_path"] for r in log}) == len(log)
    direct = imports.import_waybill_reports(spark, sf0001)
    assert changes_of(spark, scratch) == Counter(map(tuple, direct.collect()))


def test_split_and_repeated_files_are_imported_whole(spark, sf0001, scratch):
    """Records come in two batches, headers last, and then all of them again."""
    records = spark.read.parquet(f"{sf0001}/report_records.parquet")
    for turn, part in enumerate(("record_no % 2 = 1", "record_no % 2 = 0", "true", "true")):
        import_turn(spark, sf0001, scratch, records.filter(part), turn)
    found = spark.read.parquet(f"{scratch}/changes").select("turn").distinct().collect()
    assert [r.turn for r in found] == [2]
    direct = imports.import_waybill_reports(spark, sf0001)
    assert changes_of(spark, scratch) == Counter(map(tuple, direct.collect()))


def test_rows_without_a_station_are_inserted_once(spark, sf0001, scratch):
    """A made-up file without stations comes in two parts, another one between them, and a late record at last."""
    names = [r.src_field for r in waybill_job(spark, sf0001).spec.rules]
    values = {"bill_no": "N{}", "doc_created": "01.02.2012", "wagon_no": "{}"}
    rows = [("/bill/a_20120101.txt", 0, "\t".join(names))] + [
        ("/bill/a_20120101.txt", n, "\n1" + "\t".join(values.get(c, "").format(n % 4) for c in names)) for n in range(1, 7)]
    table = spark.createDataFrame([(p, n, bytearray(t, "cp1251")) for p, n, t in rows], R.RECORD_SCHEMA)
    for turn, part in enumerate(("record_no < 3", "record_no IN (3, 4, 5)", "false", "record_no = 6", "false")):
        import_turn(spark, sf0001, scratch, table.where(part), turn)
    log = spark.read.parquet(f"{scratch}/changes").where("op = 'I'").groupBy("turn").count().collect()
    assert dict(map(tuple, log)) == {2: 4, 4: 1}


def test_latest_state_writes_only_each_batchs_rows(spark, scratch, monkeypatch):
    """Made-up versions arrive in any order, one batch a second time after a failure."""
    monkeypatch.setattr(jobs, "MERGE_EVERY", 2)
    rows = [(f"k{n % 7}", f"{n * 5 % 28 + 1}.01.2012", str(n)) for n in range(60)] + [("k1", None, "x"), (None, "1.1.2012", "y")]
    process = jobs.state_batch(scratch, "key", "version", T.TimestampNTZType())
    table = lambda part: spark.createDataFrame(part, "key string, version string, note string")
    for batch_id in (0, 1, 2, 2, 3, 4):
        process(table(rows[batch_id * 12:][:14]), batch_id)
        written = spark.read.parquet(scratch).where(f"batch = {batch_id}").count()
        assert written <= 14
    seen = {r for b in range(5) for r in enumerate(rows[b * 12:][:14], b * 12)}
    latest = {k: max(int(v.split(".")[0]) for _, (key, v, _) in seen if key == k and v) for k in {f"k{n}" for n in range(7)}}
    expected = Counter(r for b in range(5) for r in rows[b * 12:][:14] if r[0] and r[1] and int(r[1].split(".")[0]) == latest[r[0]])
    found = jobs.current_state(spark, scratch).select("key", "version", "note").collect()
    assert Counter(map(tuple, found)) == expected


def test_what_one_batch_wrote_is_not_merged_again(spark, scratch):
    """Made-up versions, one date written in two ways."""
    rows = [("k", "1.2.2012", "a"), ("k", "01.02.2012", "b"), ("k ", "31.01.2012", "c"), ("m", " ", "d"), ("m", "1.1.2012", "e")]
    jobs.state_batch(scratch, "key", "version", T.TimestampNTZType())(
        spark.createDataFrame(rows, "key string, version string, note string"), 0)
    state = jobs.current_state(spark, scratch)
    assert sorted(r.note for r in state.collect()) == ["a", "b", "e"]
    assert "Join" not in state._jdf.queryExecution().optimizedPlan().toString()
