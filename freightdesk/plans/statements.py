"""Statement jobs over a folder holding statement_stage, statements,
statement_costs and field_rules.

A statement of wagon delivery and removal fees has one staged row per
version; its six fee columns are unpivoted into cost lines, one per
non-zero fee, each tagged with the cost id the mapping gives the column.
A statement whose status reads as spoiled is not inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.functions.convert import norm_text, qcol, to_float
from freightdesk.operators.ids import max_id
from freightdesk.operators.merge import (
    cell,
    drop_zero_amounts,
    insert_cost_lines,
    insert_new,
    key_names,
    latest_rows,
    stored_keys,
    unpivot_costs,
    update_matches,
    with_staged_keys,
)
from freightdesk.operators.versions import exclude_status, is_excluded_status
from freightdesk.plans.context import Job, statement_job
from freightdesk.plans.history import write_changes, write_deleted, write_inserted, write_updated
from freightdesk.plans.loads import run_load
from freightdesk.session import materialize, new_run_dir

STAGE = "statement_stage"
STATEMENT_LOG = ["table_name", "statement_num", "cost_id", "op"]


def _staged(job: Job) -> DataFrame:
    return job[STAGE]


def insert_new_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Latest unspoiled versions of unseen statements, with fresh ids; written."""
    job = statement_job(spark, folder)
    inserted = insert_new(_staged(job), job.header, job.spec)
    write_inserted(inserted, job.header, f"{new_run_dir(spark, 'insert-new-statements')}/statements")
    return inserted


def update_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Stored statements with flagged columns from the best matching staged row."""
    job = statement_job(spark, folder)
    spec = job.spec
    ups = [r.dst_field for r in spec.update_rules]
    matched = materialize(update_matches(_staged(job), job.header, spec))
    write_updated(matched, job.header, "statement_id", ups,
                  f"{new_run_dir(spark, 'update-statements')}/statements")
    return matched.select("statement_id", *ups)


def insert_statement_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Fee lines the load inserts for stored statements; they are written."""
    job = statement_job(spark, folder)
    lines = insert_cost_lines(_staged(job), job.header, job.child, job.spec,
                              max_id(job.child, "cost_line_id"))
    write_inserted(lines, job.child, f"{new_run_dir(spark, 'insert-statement-costs')}/statement_costs")
    return lines.select("cost_line_id", "statement_id", "cost_id", "amount")


def fee_line_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fees that differ from the latest staged statement, which a load never corrects."""
    job = statement_job(spark, folder)
    spec = job.spec
    keys = key_names(len(spec.key_rules))
    latest = with_staged_keys(latest_rows(_staged(job), spec, status=True), spec.key_rules, spec.header, spec)
    amount = F.coalesce(to_float(F.col("fee_text")), F.lit(0.0))
    staged = unpivot_costs(latest, keys, _fees(job)).groupBy(*keys, "cost_id").agg(F.max(amount).alias("staged"))
    parents = stored_keys(job.header, spec.key_rules, spec.header, spec, extra=[F.col("statement_id")])
    stored = job.child.filter(F.col("amount").isNotNull()).groupBy("statement_id", "cost_id").agg(
        F.sum("amount").alias("stored"))
    return staged.join(parents, keys).join(stored, ["statement_id", "cost_id"]).filter(
        F.abs(F.col("stored") - F.col("staged")) >= 0.005).select("statement_id", "cost_id", "stored", "staged")


def correct_fee_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bring stored fees that differ from the latest staged statement into line; the rows changed and deleted.

    The first line of such a fee takes the staged amount, 0 included, and its
    other lines go.  New amounts and deleted ids are written;
    ``history.tables_after`` applies them.
    """
    job = statement_job(spark, folder)
    drift = materialize(fee_line_drift(spark, folder).select("statement_id", "cost_id", "staged"))
    lines = job.child.join(drift, ["statement_id", "cost_id"])
    first = lines.groupBy("statement_id", "cost_id").agg(F.min("cost_line_id").alias("first_id"))
    change = F.col("amount").isNull() | (F.abs(F.col("amount") - F.col("staged")) >= 0.005)
    kept = F.col("cost_line_id") == F.col("first_id")
    log = materialize(lines.join(first, ["statement_id", "cost_id"]).where(~kept | change).select(
        "cost_line_id", F.when(kept, "U").otherwise("D").alias("op"), F.col("amount").alias("old_amount"),
        F.when(kept, F.col("staged")).alias("new_amount")))
    path = f"{new_run_dir(spark, 'correct-fees')}/statement_costs"
    write_deleted(log.where("op = 'D'").select("cost_line_id"), "cost_line_id", path)
    write_updated(log.where("op = 'U'").select("cost_line_id", F.col("new_amount").alias("amount")),
                  job.child, "cost_line_id", ["amount"], path)
    return log


def run_statement_load(job: Job, staged: DataFrame | None = None, write: bool = True):
    """Run the three statement steps on ``staged`` (default: the staged table)."""
    result = run_load(job.kind, job.spec, _staged(job) if staged is None else staged,
                      job.header, job.child)
    if write:
        result.extra["folder"] = new_run_dir(job.spark, "load-statements")
        write_changes(result, result.extra["folder"])
    return result


def load_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged statement batch and return its net change log."""
    result = run_statement_load(statement_job(spark, folder))
    return result.changes.select(*STATEMENT_LOG)


def _fees(job: Job) -> list[tuple[str, int]]:
    return [(r.src_field, r.cost_id) for r in job.spec.fee_rules]


def unpivot_statement_fees(spark: SparkSession, folder: str) -> DataFrame:
    """One row per staged statement row and fee column, with the rule's cost id."""
    job = statement_job(spark, folder)
    spec = job.spec
    num, ver = spec.group_rules[0].src_field, spec.version_rules[0].src_field
    staged = _staged(job).select(qcol(num).alias("statement_no"), qcol(ver).alias("version"),
                                 *[qcol(f) for f, _ in _fees(job)])
    return unpivot_costs(staged, ["statement_no", "version"], _fees(job))


def nonzero_fee_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Fee cells the loader treats as non-zero, testing the raw text."""
    return drop_zero_amounts(unpivot_statement_fees(spark, folder), "fee_text", "text")


def exclude_spoiled_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Staged statement rows whose status is set and not spoiled."""
    job = statement_job(spark, folder)
    spec = job.spec
    return exclude_status(_staged(job), spec.status_field, spec.excluded_status)


def tied_latest_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statements whose latest version is carried by several staged rows."""
    job = statement_job(spark, folder)
    spec = job.spec
    staged = _staged(job)
    g, v = spec.group_rules[0], spec.version_rules[0]
    latest = latest_rows(staged, spec)
    whole = F.struct(*[qcol(c) for c in staged.columns])
    per = latest.groupBy(norm_text(cell(g)).alias("doc_key")).agg(
        F.max(cell(v)).alias("latest_version"), F.count(F.lit(1)).alias("rows"),
        F.countDistinct(whole).alias("distinct_rows"))
    return per.filter(F.col("rows") > 1)


def spoiled_latest_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statements whose latest rows are all spoiled, and whether an older clean one exists.

    One grouped aggregate: the greatest version and the greatest unspoiled
    version of each group.  The latest rows are all spoiled exactly when
    the greatest unspoiled version is lower (or missing); any unspoiled
    version is then an older one.
    """
    job = statement_job(spark, folder)
    spec = job.spec
    g, v = spec.group_rules[0], spec.version_rules[0]
    spoiled = is_excluded_status(qcol(spec.status_field), spec.excluded_status)
    rows = _staged(job).filter(cell(g).isNotNull() & cell(v).isNotNull())
    per = rows.groupBy(norm_text(cell(g)).alias("doc_key")).agg(
        F.max(cell(v)).alias("latest_version"),
        F.max(F.when(~spoiled, cell(v))).alias("clean"))
    out = per.filter(F.col("clean").isNull() | (F.col("clean") < F.col("latest_version")))
    return out.select("doc_key", "latest_version",
                      F.col("clean").isNotNull().alias("older_unspoiled"))


def parse_decimal_comma(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct fee or total text with the number it denotes."""
    job = statement_job(spark, folder)
    spec = job.spec
    total = [r.src_field for r in spec.header_rules if r.dst_field == "total"]
    cols = [f for f, _ in _fees(job)] + total
    texts = _staged(job).select(F.explode(F.array(*[qcol(c) for c in cols])).alias("fee_text"))
    texts = texts.filter(F.col("fee_text").isNotNull()).distinct()
    return texts.select("fee_text", to_float(F.col("fee_text")).alias("amount"))
