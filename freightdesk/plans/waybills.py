"""Waybill jobs over a folder holding bill_stage, bills, bill_cars and field_rules.

Every job takes ``(spark, folder)`` and returns a DataFrame.  The staged
waybill batch has one row per wagon per version of a waybill; the mapping's
SrcTableBill rules say which staged column feeds which column of ``bills``
(headers) and ``bill_cars`` (wagons).  Jobs that change tables write the
changes to a fresh folder under the session's output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.functions.convert import convert, norm_text, qcol
from freightdesk.operators.changes import net_changes as net_change_rows
from freightdesk.operators.ids import assign_ids, max_id
from freightdesk.operators.merge import (
    cell,
    child_candidates,
    conform,
    converted,
    delete_cascade,
    insert_new,
    key_names,
    latest_rows,
    new_rows,
    stored_keys,
    update_matches,
    with_staged_keys,
)
from freightdesk.operators.tables import page
from freightdesk.operators.versions import version_maxima
from freightdesk.plans.context import Job, waybill_job
from freightdesk.plans.history import tables_after, write_changes, write_deleted, write_inserted, write_updated
from freightdesk.plans.loads import run_load
from freightdesk.session import materialize, new_run_dir
from freightdesk.sources.tables import append_rows

STAGE = "bill_stage"


def _staged(job: Job) -> DataFrame:
    return job[STAGE]


# -- versions ---------------------------------------------------------------

def latest_waybill_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows carrying their waybill's latest version, compared as text."""
    job = waybill_job(spark, folder)
    return latest_rows(_staged(job), job.spec, order="text")


def latest_waybill_versions_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows carrying their waybill's latest version, compared as dates."""
    job = waybill_job(spark, folder)
    return latest_rows(_staged(job), job.spec, order="typed")


def waybill_version_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Per waybill number: the greatest version text and the rows carrying a version."""
    job = waybill_job(spark, folder)
    spec = job.spec
    return version_maxima(_staged(job), [norm_text(cell(r)) for r in spec.group_rules],
                          [cell(r) for r in spec.version_rules],
                          group_names=["doc_key"], version_names=["max_version"])


def text_typed_version_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Waybills whose latest version differs between text and date comparison."""
    job = waybill_job(spark, folder)
    spec = job.spec
    g = spec.group_rules[0]
    v = spec.version_rules[0]
    vtype = job.spec.header.field(v.dst_field).dataType
    rows = _staged(job).select(norm_text(cell(g)).alias("doc_key"), cell(v).alias("v"))
    rows = rows.filter(F.col("doc_key").isNotNull() & F.col("v").isNotNull())
    per = rows.groupBy("doc_key").agg(
        F.max("v").alias("text_latest"),
        F.max(convert(F.col("v"), vtype)).alias("typed_latest"))
    text_ts = convert(F.col("text_latest"), vtype)
    return per.filter(F.col("typed_latest").isNotNull() & (F.trim("text_latest") != "")
                      & (text_ts != F.col("typed_latest"))).select(
        "doc_key", "text_latest", F.col("typed_latest"))


def parse_day_first_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct staged version text with the day-first timestamp it denotes."""
    job = waybill_job(spark, folder)
    v = job.spec.version_rules[0]
    vtype = job.spec.header.field(v.dst_field).dataType
    texts = _staged(job).select(cell(v).alias("version_text")).filter(
        F.col("version_text").isNotNull()).distinct()
    return texts.select("version_text", convert(F.col("version_text"), vtype).alias("created_at"))


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Latest rows whose business key converts to NULL, counted per raw key pair."""
    job = waybill_job(spark, folder)
    spec = job.spec
    latest = latest_rows(_staged(job), spec)
    keyed = with_staged_keys(latest, spec.key_rules, spec.header, spec)
    kn = key_names(len(spec.key_rules))
    any_null = F.lit(False)
    for n in kn:
        any_null = any_null | F.col(n).isNull()
    raw = [cell(r).alias(r.src_field) for r in spec.key_rules]
    out = keyed.filter(any_null).groupBy(*raw).agg(F.count(F.lit(1)).alias("rows"))
    num, st = spec.key_rules[0].src_field, spec.key_rules[1].src_field
    return out.select(qcol(num).alias("bill_no"), qcol(st).alias("dep_station"), "rows")


def repeated_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows present two or more times, with their number of copies."""
    staged = _staged(waybill_job(spark, folder))
    cols = [qcol(c) for c in staged.columns]
    grouped = staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.filter(F.col("copies") > 1).select(
        F.col("bill_no"), F.col("doc_created").alias("version"),
        F.col("wagon_no").alias("car_no"), "copies")


# -- headers ----------------------------------------------------------------

def conform_waybill_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged row converted to the typed header columns."""
    job = waybill_job(spark, folder)
    return conform(_staged(job), job.spec)


def new_waybills(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct staged business keys that no stored waybill has."""
    job = waybill_job(spark, folder)
    spec = job.spec
    kn = key_names(len(spec.key_rules))
    keys = with_staged_keys(_staged(job), spec.key_rules, spec.header, spec).select(*kn).distinct()
    stored = stored_keys(job.header, spec.key_rules, spec.header, spec)
    out = new_rows(keys, stored, kn)
    return out.select(*[F.col(n).alias(r.dst_field if i else "doc_key")
                        for i, (n, r) in enumerate(zip(kn, spec.key_rules))])


def insert_new_waybills(spark: SparkSession, folder: str) -> DataFrame:
    """Header rows the load inserts, with fresh ids; they are written."""
    job = waybill_job(spark, folder)
    inserted = insert_new(_staged(job), job.header, job.spec)
    write_inserted(inserted, job.header, f"{new_run_dir(spark, 'insert-new-waybills')}/bills")
    return inserted


def assign_bill_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free ids after the largest stored bill_id for the headers the load inserts."""
    job = waybill_job(spark, folder)
    inserted = insert_new(_staged(job), job.header, job.spec)
    return inserted.select("bill_id", "bill_num", "dep_st", "bill_create_date")


def matched_waybills(spark: SparkSession, folder: str) -> DataFrame:
    """Stored waybills with the number of staged rows and versions matching their key."""
    job = waybill_job(spark, folder)
    spec = job.spec
    kn = key_names(len(spec.key_rules))
    v = spec.version_rules[0]
    keyed = with_staged_keys(_staged(job), spec.key_rules, spec.header, spec)
    cond = F.lit(True)
    for n in kn:
        cond = cond & F.col(n).isNotNull()
    per_key = keyed.filter(cond).groupBy(*kn).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.countDistinct(cell(v)).alias("versions"))
    stored = stored_keys(job.header, spec.key_rules, spec.header, spec, extra=[F.col("bill_id")])
    return stored.join(per_key, kn, "inner").select("bill_id", "staged_rows", "versions")


def update_waybills(spark: SparkSession, folder: str) -> DataFrame:
    """Matched stored waybills with their flagged columns after the update."""
    job = waybill_job(spark, folder)
    spec = job.spec
    ups = [r.dst_field for r in spec.update_rules]
    matched = materialize(update_matches(_staged(job), job.header, spec))
    write_updated(matched, job.header, "bill_id", ups, f"{new_run_dir(spark, 'update-waybills')}/bills")
    return matched.select("bill_id", *ups)


def waybill_update_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored waybill value that the update replaces, fills or blanks out."""
    job = waybill_job(spark, folder)
    ups = [r.dst_field for r in job.spec.update_rules]
    new = update_matches(_staged(job), job.header, job.spec).select(
        "bill_id", *[qcol(c).alias(f"__new_{c}") for c in ups])
    cells = [F.when(~qcol(c).eqNullSafe(qcol(f"__new_{c}")), F.struct(
        F.lit(c).alias("column_name"), qcol(c).cast("string").alias("old_value"),
        qcol(f"__new_{c}").cast("string").alias("new_value"))) for c in ups]
    changed = job.header.join(new, "bill_id").select(
        "bill_id", F.inline(F.array_compact(F.array(*cells))))
    change = F.when(F.col("old_value").isNull(), "filled").when(
        F.col("new_value").isNull(), "blanked").otherwise("changed")
    return changed.select("bill_id", "column_name", change.alias("change"), "old_value", "new_value")


def last_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change log of the header update: one 'U' row per matched bills row."""
    job = waybill_job(spark, folder)
    matched = update_matches(_staged(job), job.header, job.spec)
    return matched.select(F.lit("bills").alias("table_name"),
                          F.col("bill_id").alias("row_id"), F.lit("U").alias("op"))


def _insert_and_update(job: Job):
    spec = job.spec
    staged = _staged(job)
    inserted = insert_new(staged, job.header, spec, max_id(job.header, "bill_id"))
    after = append_rows(inserted, job.header)
    matched = materialize(update_matches(staged, after, spec, keep=["bill_num", "dep_st"]))
    return inserted, matched


def net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Net header changes of one load: inserts once as 'I', other matches as 'U'."""
    inserted, matched = _insert_and_update(waybill_job(spark, folder))
    cols = ["bill_id", "bill_num", "dep_st"]
    return net_change_rows(inserted.select(*cols), matched.select(*cols), "bill_id")


def updated_not_inserted(spark: SparkSession, folder: str) -> DataFrame:
    """Ids the update matched that the insert of the same run did not create."""
    inserted, matched = _insert_and_update(waybill_job(spark, folder))
    return matched.select("bill_id").subtract(inserted.select("bill_id"))


def stale_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Stored waybills the update would overwrite from an older report."""
    job = waybill_job(spark, folder)
    spec = job.spec
    v = spec.version_rules[0]
    vtype = spec.header.field(v.dst_field).dataType
    matched = update_matches(_staged(job), job.header, spec, keep=[v.dst_field])
    staged_created = convert(F.col("__version0"), vtype)
    out = matched.select("bill_id", F.col(v.dst_field).alias("stored_created"),
                         staged_created.alias("staged_created"))
    return out.filter(F.col("stored_created") > F.col("staged_created"))


def ambiguous_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored keys whose latest staged rows disagree on the update cells."""
    job = waybill_job(spark, folder)
    spec = job.spec
    kn = key_names(len(spec.key_rules))
    v = spec.version_rules[0]
    keyed = with_staged_keys(_staged(job), spec.key_rules, spec.header, spec)
    cond = F.lit(True)
    for n in kn:
        cond = cond & F.col(n).isNotNull()
    keyed = keyed.filter(cond)
    stored = stored_keys(job.header, spec.key_rules, spec.header, spec).distinct()
    keyed = keyed.join(stored, kn, "left_semi")
    top = keyed.groupBy(*kn).agg(F.max(cell(v)).alias("version"))
    # Rows carrying the greatest version; a NULL greatest version means all are NULL.
    at_top = keyed.join(top, kn, "inner").filter(
        cell(v).eqNullSafe(F.col("version")))
    tuples = F.struct(*[cell(r).alias(f"u{j}") for j, r in enumerate(spec.update_rules)])
    variants = at_top.groupBy(*kn, "version").agg(F.countDistinct(tuples).alias("variants"))
    return variants.filter(F.col("variants") > 1).select(
        F.col(kn[0]).alias("doc_key"), F.col(kn[1]).alias("dep_st"), "version", "variants")


# -- wagons -----------------------------------------------------------------

def _attached(job: Job) -> DataFrame:
    spec = job.spec
    kn = key_names(len(spec.key_rules))
    latest = latest_rows(_staged(job), spec)
    keyed = with_staged_keys(latest, spec.key_rules, spec.header, spec)
    parents = stored_keys(job.header, spec.key_rules, spec.header, spec, extra=[F.col("bill_id")])
    ck = spec.child_key_rules[0]
    return keyed.join(parents, kn, "inner").select(
        "bill_id", converted(ck, spec.child, spec).alias(ck.dst_field))


def attach_waybill_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stored waybill id for each latest staged wagon row, by business key."""
    return _attached(waybill_job(spark, folder))


def new_wagons(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs (bill_id, car_num) of latest staged rows not yet stored."""
    job = waybill_job(spark, folder)
    pairs = _attached(job)
    stored = job.child.select("bill_id", "car_num")
    return pairs.join(stored, ["bill_id", "car_num"], "left_anti")


def insert_wagons(spark: SparkSession, folder: str) -> DataFrame:
    """Wagon rows the load inserts under stored waybills; they are written."""
    job = waybill_job(spark, folder)
    spec = job.spec
    rows = child_candidates(_staged(job), job.header, job.child, spec)
    wagons = assign_ids(rows, max_id(job.child, "bill_car_id"), "bill_car_id")
    write_inserted(wagons, job.child, f"{new_run_dir(spark, 'insert-wagons')}/bill_cars")
    return wagons


def orphan_wagons(spark: SparkSession, folder: str) -> DataFrame:
    """Stored wagons whose waybill does not exist."""
    job = waybill_job(spark, folder)
    cars = job.child.select("bill_car_id", "bill_id", "car_num")
    return cars.join(job.header.select("bill_id"), "bill_id", "left_anti").select(
        "bill_car_id", "bill_id", "car_num")


def duplicate_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Waybill business keys stored more than once."""
    bills = waybill_job(spark, folder).header
    keyed = bills.select(norm_text(F.col("bill_num")).alias("doc_key"), "dep_st", "bill_id")
    keyed = keyed.filter(F.col("doc_key").isNotNull() & F.col("dep_st").isNotNull())
    return keyed.groupBy("doc_key", "dep_st").agg(
        F.count(F.lit(1)).alias("rows"), F.min("bill_id").alias("min_bill_id"),
        F.max("bill_id").alias("max_bill_id")).filter(F.col("rows") > 1)


def wagon_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored waybills whose declared wagon count differs from their stored wagons."""
    job = waybill_job(spark, folder)
    counts = job.child.filter(F.col("bill_id").isNotNull()).groupBy("bill_id").agg(
        F.count(F.lit(1)).alias("wagons"))
    bills = job.header.filter(F.col("car_qtty").isNotNull()).select("bill_id", "car_qtty")
    out = bills.join(counts, "bill_id", "left").select(
        "bill_id", "car_qtty", F.coalesce(F.col("wagons"), F.lit(0)).cast("bigint").alias("wagons"))
    return out.filter(F.col("car_qtty") != F.col("wagons"))


def delete_waybills_cascade(spark: SparkSession, folder: str,
                            before: str = "2011-03-01 00:00:00") -> DataFrame:
    """Delete waybills created before ``before`` with their wagons; log the deleted rows."""
    job = waybill_job(spark, folder)
    bills, cars = job.header, job.child
    ids = bills.filter(F.col("bill_create_date") < F.lit(before).cast("timestamp_ntz")).select(
        "bill_id")
    _, _, log = delete_cascade(bills, cars, materialize(ids), "bill_id", "bill_id",
                               "bill_car_id", "bills", "bill_cars")
    log = materialize(log)
    run = new_run_dir(spark, "delete-waybills")
    for table, id_col in (("bills", "bill_id"), ("bill_cars", "bill_car_id")):
        write_deleted(log.where(F.col("table_name") == table).select("row_id"), id_col, f"{run}/{table}")
    return log


def merge_duplicate_waybills(spark: SparkSession, folder: str) -> DataFrame:
    """Merge waybills stored more than once under one business key; the rows deleted and moved.

    Of a key's waybills the one created last stays, then that with the smallest
    id.  The others' wagons move to it.  Of its wagons with one number a single
    one stays, its own before a moved one.  Ids of deleted rows and the new
    parents of moved wagons are written; ``history.tables_after`` applies them.
    """
    job = waybill_job(spark, folder)
    kn = key_names(len(job.spec.key_rules))
    order = F.struct(F.col("bill_create_date").isNotNull(), F.col("bill_create_date"), -F.col("bill_id"))
    keyed = stored_keys(job.header, job.spec.key_rules, job.spec.header, job.spec,
                        extra=[F.col("bill_id"), order.alias("__order")])
    kept = keyed.groupBy(*kn).agg(F.count("*").alias("rows"), F.max_by("bill_id", "__order").alias("kept_bill_id"))
    merged = materialize(keyed.join(kept.where("rows > 1"), kn).select("bill_id", "kept_bill_id"))
    wagons = job.child.select("bill_car_id", "bill_id", "car_num").join(merged, "bill_id")
    # The smallest of (moved, id) stays for each number; wagons without one are told apart by their id.
    wagons = materialize(wagons.select(
        "kept_bill_id", "bill_car_id", (F.col("bill_id") != F.col("kept_bill_id")).alias("moved"), "car_num",
        F.when(F.col("car_num").isNull(), F.col("bill_car_id")).alias("alone")))
    first = wagons.groupBy("kept_bill_id", "car_num", "alone").agg(
        F.min(F.struct("moved", "bill_car_id")).alias("first")).select(F.col("first.bill_car_id").alias("bill_car_id"), F.lit(True).alias("stays"))
    wagons = wagons.join(first, "bill_car_id", "left").where("moved OR stays IS NULL")
    log = materialize(merged.where("bill_id <> kept_bill_id").select(
        F.lit("bills").alias("table_name"), F.col("bill_id").alias("row_id"), F.lit("D").alias("op"), "kept_bill_id").union(
        wagons.select(F.lit("bill_cars"), "bill_car_id", F.when(F.col("stays"), "U").otherwise("D"), "kept_bill_id")))
    run = new_run_dir(spark, "merge-waybills")
    cars = log.where("table_name = 'bill_cars'")
    write_deleted(log.where("table_name = 'bills'").select("row_id"), "bill_id", f"{run}/bills")
    write_deleted(cars.where("op = 'D'").select("row_id"), "bill_car_id", f"{run}/bill_cars")
    write_updated(cars.where("op = 'U'").select(F.col("row_id").alias("bill_car_id"), F.col("kept_bill_id").alias("bill_id")),
                  job.child, "bill_car_id", ["bill_id"], f"{run}/bill_cars")
    return log


# -- whole loads ------------------------------------------------------------

WAYBILL_LOG = ["table_name", "bill_num", "dep_st", "car_num", "op"]


def run_waybill_load(job: Job, staged: DataFrame | None = None, write: bool = True):
    """Run the three waybill steps on ``staged`` (default: the staged table)."""
    result = run_load(job.kind, job.spec, _staged(job) if staged is None else staged,
                      job.header, job.child)
    if write:
        result.extra["folder"] = new_run_dir(job.spark, "load-waybills")
        write_changes(result, result.extra["folder"])
    return result


def load_waybills(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged waybill batch and return its net change log."""
    result = run_waybill_load(waybill_job(spark, folder))
    return result.changes.select(*WAYBILL_LOG)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per waybill load step: table, operation, rows affected, error."""
    result = run_waybill_load(waybill_job(spark, folder))
    return result.summary(spark)


def page_change_log(spark: SparkSession, folder: str, offset: int = 100,
                    count: int = 50) -> DataFrame:
    """Rows ``offset+1 .. offset+count`` of the waybill load's change log."""
    result = run_waybill_load(waybill_job(spark, folder))
    order = [F.col(c).asc_nulls_first() for c in WAYBILL_LOG[:4]] + [F.col("op").asc_nulls_first()]
    return page(result.changes.select(*WAYBILL_LOG), order, offset, count)


def rerun_waybill_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load, write its changes, run it again on the changed tables; the second run's log."""
    job = waybill_job(spark, folder)
    first = run_waybill_load(job)
    again = Job(spark, folder, job.kind)
    again.tables["bills"], again.tables["bill_cars"] = tables_after(
        job.kind, job.header, job.child, first.extra["folder"])
    second = run_waybill_load(again)
    return second.changes.select(*WAYBILL_LOG)
