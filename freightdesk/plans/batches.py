"""Scheduled loads of staged batches: cards, requests, and all four kinds together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.functions.convert import qcol
from freightdesk.plans.context import Job, card_job, request_job, statement_job, waybill_job
from freightdesk.plans.history import tables_after, write_changes
from freightdesk.plans.loads import LoadResult, MissingFieldsError, error_text, run_load
from freightdesk.session import new_run_dir

#: The staged table of each kind, and whether its columns are named after the target's.
STAGED = {"bill": ("bill_stage", False), "vpu": ("statement_stage", False),
          "nk": ("card_stage", True), "z": ("request_stage", True)}


def staged_batch(job: Job) -> DataFrame:
    """The kind's staged table, with the column names that its mapping reads."""
    name, by_target = STAGED[job.kind.folder]
    staged = job[name]
    if not by_target:
        return staged
    missing = [r.dst_field for r in job.spec.header_rules if r.dst_field not in staged.columns]
    if missing:
        raise MissingFieldsError(missing)
    return staged.select(*[qcol(r.dst_field).alias(r.src_field) for r in job.spec.header_rules])


def load_staged(job: Job) -> LoadResult:
    """Load the kind's staged batch; its changes and step outcomes are written."""
    result = run_load(job.kind, job.spec, staged_batch(job), job.header, job.child)
    result.extra["folder"] = new_run_dir(job.spark, f"load-{job.kind.name}")
    write_changes(result, result.extra["folder"])
    return result


def changed_rows(job: Job, columns: list[str]) -> DataFrame:
    """Load the batch; its inserted rows ('I') and other updated rows ('U') as they stand afterwards."""
    result = load_staged(job)
    key = job.kind.header_id
    ids = [df.select(qcol(key), F.lit(op).alias("op")) for df, op in
           ((result.inserted, "I"), (result.matched, "U")) if df is not None]
    after, _ = tables_after(job.kind, job.header, job.child, result.extra["folder"])
    if not ids:
        return after.select(*columns, F.lit("").alias("op")).limit(0)
    ops = ids[0] if len(ids) == 1 else ids[0].union(ids[1])
    # 'I' sorts before 'U': a row that was inserted and then updated counts as inserted.
    return after.join(ops.groupBy(key).agg(F.min("op").alias("op")), key).select(*columns, "op")


def load_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged card batch and return the cards that it inserted or updated."""
    return changed_rows(card_job(spark, folder), [
        "card_num", "ext_card_id", "card_date", "card_state", "station", "payer_okpo", "total"])


def load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged request batch and return the requests that it inserted or updated."""
    return changed_rows(request_job(spark, folder), [
        "request_num", "ext_request_id", "request_date", "request_state", "dep_st", "consignor",
        "car_qtty", "start_date"])


def load_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load all four staged batches; one row for each step with what it did or why it failed.

    A load that can't start, as its mapping or batch is unusable, fails in every
    step, and the other kinds are loaded all the same.
    """
    rows = []
    for make in (waybill_job, statement_job, card_job, request_job):
        job = make(spark, folder)
        kind = job.kind
        try:
            steps = [(s.step_no, s.table_name, s.operation, int(s.rows_affected), s.error)
                     for s in load_staged(job).steps]
        except Exception as failure:
            tables = [(kind.header, "I"), (kind.header, "U")] + ([(kind.child, "I")] if kind.child else [])
            steps = [(n, *t, 0, error_text(failure)) for n, t in enumerate(tables, 1)]
        rows += [(kind.folder, *s[:4], s[4] is not None, s[4]) for s in steps]
    out = spark.createDataFrame(rows, "kind string, step_no int, table_name string, operation string, "
                                      "rows_affected bigint, failed boolean, error string")
    path = f"{new_run_dir(spark, 'load-all')}/steps"
    out.write.parquet(path)
    return spark.read.parquet(path)
