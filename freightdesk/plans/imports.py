"""Whole imports from raw report records, one job per document kind.

An import decodes the records of one kind's report files, drops noise,
quarantines files that are malformed or lack a mapped column, stages the
kept records of the other files as one all-text batch (cells placed by
header name, so column order may differ between files), and loads that
batch with the kind's preset.  The staged batch lies in the run's folder and is
read back from what was written, which also cuts the lineage before the load.
The quarantine list, the changes to the target tables and the outcome of each
step are written to a fresh run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.operators.changes import load_summary
from freightdesk.operators.ids import assign_ids
from freightdesk.plans.context import Job, card_job, request_job, statement_job, waybill_job
from freightdesk.plans.history import LAST, NEW, tables_after, write_changes
from freightdesk.plans.loads import LoadResult, error_text, run_load
from freightdesk.plans.replay import IMPORT, replay, shuffled
from freightdesk.plans.reports import accepted_records, report_text, stage_batch, write_quarantine
from freightdesk.session import materialize, new_run_dir
from freightdesk.sources import checks
from freightdesk.sources import reports as R
from freightdesk.sources.tables import Tables, path_exists, table_path, write_table

STAGE_TABLES = {"bill": "bill_stage", "vpu": "statement_stage"}


def batch_columns(job: Job) -> list[str]:
    """Columns of the staged batch: the staging table's, else the mapped ones."""
    stage_name = STAGE_TABLES.get(job.kind.folder)
    if stage_name is not None and path_exists(job.spark, table_path(job.folder, stage_name)):
        return job[stage_name].columns
    return job.spec.source_fields()


def stage_reports(job: Job, text: DataFrame, run: str) -> DataFrame:
    """Quarantine and stage one kind's report files; return the staged batch."""
    folder = job.kind.folder
    quarantine = write_quarantine(text, job["field_rules"], folder, f"{run}/quarantine")
    columns = batch_columns(job)
    batch = R.by_name(accepted_records(text, quarantine, folder), columns)
    return stage_batch(job.spark, job.folder, folder, batch, columns, run)


def import_reports(job: Job, text: DataFrame | None = None, tables: str | None = None,
                   number: int = 0, mode: str = NEW) -> LoadResult:
    """Stage one kind's report files and load them.

    The changes go to the run folder, or to ``tables`` as those of load ``number`` there, written with ``mode``.
    """
    run = new_run_dir(job.spark, f"import-{job.kind.folder}")
    if text is None:
        text = report_text(job.spark, job.folder, job.kind.folder, keep=True)
    staged = stage_reports(job, text, run)
    result = run_load(job.kind, job.spec, staged, job.header, job.child)
    write_changes(result, tables or run, number, mode)
    return result


def import_waybill_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Waybill import from raw reports; the load's change log."""
    result = import_reports(waybill_job(spark, folder))
    return result.changes.select("table_name", "bill_num", "dep_st", "car_num", "op")


def import_statement_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Statement import from raw reports; the load's change log."""
    result = import_reports(statement_job(spark, folder))
    return result.changes.select("table_name", "statement_num", "cost_id", "op")


def import_card_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Accumulation-card import from raw reports: card_num and op per change."""
    result = import_reports(card_job(spark, folder))
    return result.changes.select("card_num", "op")


def import_request_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Transport-request import from raw reports: request_num and op per change."""
    result = import_reports(request_job(spark, folder))
    return result.changes.select("request_num", "op")


def import_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Route every report file by kind to its import; one summary row per step."""
    text = report_text(spark, folder, keep=True)
    frames = []
    for make in (waybill_job, statement_job, card_job, request_job):
        job = make(spark, folder)
        result = import_reports(job, text)
        frames.append(load_summary(spark, result.steps, {"kind": job.kind.folder}))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def numbered_in_file_order(files: DataFrame) -> DataFrame:
    """``files(file_path, ...)`` with ``import_no`` from 1: by the yyyymmdd date in the file name, then by path."""
    name = F.regexp_extract("file_path", "[^/]*$", 0)
    ordered = files.orderBy(F.regexp_extract(name, "[0-9]{8}", 0), "file_path")
    return assign_ids(ordered, 0, IMPORT).withColumn(IMPORT, F.col(IMPORT).cast("int"))


def numbered(staged: DataFrame, imports: DataFrame) -> DataFrame:
    """Staged rows with the ``import_no`` of their file; files that ``imports`` doesn't list are left out."""
    return staged.join(shuffled(imports.select("file_path", IMPORT)), "file_path")


def replay_in_file_order(job: Job) -> tuple[DataFrame, DataFrame]:
    """Import a kind's accepted files one at a time in file-date order; the final tables.

    Each file is an import of its own on the tables that the one before it left,
    so versions compare within one file only and a later import of an older
    report overwrites newer values. All files are loaded in one pass.
    """
    spark, kind = job.spark, job.kind
    run = new_run_dir(spark, f"replay-{kind.name}")
    staged = stage_reports(job, report_text(spark, job.folder, kind.folder, keep=True), run)
    imports = numbered_in_file_order(staged.select("file_path").distinct())
    replay(kind, job.spec, numbered(staged, imports), imports, job.header, job.child, run)
    return tables_after(kind, job.header, job.child, run, LAST)


def import_reports_in_file_order(spark: SparkSession, folder: str) -> DataFrame:
    """Replay waybill files in file-date order; the final waybills with their number of wagons."""
    bills, cars = replay_in_file_order(waybill_job(spark, folder))
    wagons = cars.filter(F.col("bill_id").isNotNull()).groupBy("bill_id").agg(
        F.count(F.lit(1)).alias("wagons"))
    return bills.join(wagons, "bill_id", "left").select(
        "bill_num", "dep_st", "bill_state", "bill_create_date",
        F.coalesce(F.col("wagons"), F.lit(0)).cast("bigint").alias("wagons"))


def replay_statements_in_file_order(spark: SparkSession, folder: str) -> DataFrame:
    """Replay statement files in file-date order; the final statements with their fee-line totals."""
    statements, costs = replay_in_file_order(statement_job(spark, folder))
    sums = costs.groupBy("statement_id").agg(
        F.count(F.lit(1)).alias("cost_lines"), F.sum("amount").alias("cost_sum"))
    return statements.join(sums, "statement_id", "left").select(
        "statement_num", "pu_state", "pu_date", "total",
        F.coalesce("cost_lines", F.lit(0)).cast("bigint").alias("cost_lines"),
        F.coalesce("cost_sum", F.lit(0.0)).alias("cost_sum"))


def replay_all_in_file_order(spark: SparkSession, folder: str) -> DataFrame:
    """Import the files of all kinds one at a time in file-date order; the outcome of each file.

    The kinds share no table, so each is replayed by itself, under the numbers
    that its files have among all. Where a kind's mapping is unusable, every
    step of its imports fails.
    """
    text = report_text(spark, folder, keep=True)
    rules = Tables(spark, folder)["field_rules"]
    files = materialize(file_summary(text, rules).select("file_path", "kind", "accepted", "reasons"))
    imports = numbered_in_file_order(files.where("accepted").select("file_path", "kind"))
    run = new_run_dir(spark, "replay-all")
    outcomes = None
    for make in (waybill_job, statement_job, card_job, request_job):
        job = make(spark, folder)
        own = imports.where(F.col("kind") == job.kind.folder)
        try:
            staged = stage_reports(job, text, f"{run}/{job.kind.name}")
            steps = replay(job.kind, job.spec, numbered(staged, own), own, job.header, job.child, f"{run}/{job.kind.name}")
        except ValueError as unusable:
            steps = own.select(IMPORT, F.lit(1).alias("step_no"), F.lit(0).cast("long").alias("rows_affected"),
                               F.lit(error_text(unusable)).alias("error"))
        steps = steps.select(IMPORT, "step_no", "rows_affected", "error")
        outcomes = steps if outcomes is None else outcomes.union(steps)
    rows = [F.coalesce(F.sum(F.when(F.col("step_no") == n, F.col("rows_affected"))), F.lit(0)).alias(name)
            for n, name in enumerate(("inserted", "updated", "children"), 1)]
    errors = F.transform(F.array_sort(F.collect_list(F.when(F.col("error").isNotNull(), F.struct("step_no", "error")))),
                         lambda e: e.getField("error"))
    outcomes = outcomes.groupBy(IMPORT).agg(*rows, F.nullif(F.array_join(errors, "; "), F.lit("")).alias("error"))
    result = files.join(imports.select("file_path", IMPORT), "file_path", "left").join(outcomes, IMPORT, "left").select(
        "file_path", "kind", IMPORT,
        F.when(~F.col("accepted"), "rejected").when(F.col("error").isNotNull(), "failed").otherwise("loaded").alias("outcome"),
        "reasons", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("inserted", "updated", "children")], "error")
    return spark.read.parquet(write_table(result, f"{run}/files"))


def import_summary_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """For every report file: whether an import accepts it, why not, and how many rows it stages."""
    return file_summary(report_text(spark, folder, keep=True), Tables(spark, folder)["field_rules"])


def file_summary(text: DataFrame, field_rules: DataFrame) -> DataFrame:
    """``import_summary_by_file`` of decoded records, which are read several times."""
    kept = (F.col("record_no") > 0) & R.noise_reason(F.col("text")).isNull()
    files = text.groupBy("file_path").agg(
        F.max((F.col("record_no") == 0).cast("int")).alias("headers"), F.count_if(kept).alias("rows"))
    missing = checks.missing_list(checks.missing_fields(
        R.headers(text), field_rules))
    bad = R.malformed_files(text).groupBy("file_path").agg(F.collect_set("reason").alias("bad"))
    kind = F.nullif(R.kind_of(F.col("file_path")), F.lit(""))
    found = F.concat(F.coalesce("bad", F.array().cast("array<string>")), F.array_compact(F.array(
        F.when(F.col("missing").isNotNull(), "missing_field"), F.when(F.col("kind").isNull(), "unknown_kind"))))
    reasons = F.when(F.col("headers") == 0, F.array(F.lit("no_header"))).otherwise(F.array_sort(found))
    return files.join(bad, "file_path", "left").join(missing, "file_path", "left").withColumn(
        "kind", kind).withColumn("why", reasons).select(
        "file_path", "kind", (F.size("why") == 0).alias("accepted"),
        F.nullif(F.array_join("why", ", "), F.lit("")).alias("reasons"),
        F.when(F.col("headers") == 1, F.col("missing")).alias("missing"),
        F.when(F.size("why") == 0, F.col("rows")).otherwise(0).cast("bigint").alias("rows_staged"))
