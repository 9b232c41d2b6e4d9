"""Questions to the archive of report files: what columns hold, what documents went through, what no table has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightdesk.functions.convert import convertible, datetime_value, is_blank, norm_text, text_key
from freightdesk.operators.merge import cell, latest_rows
from freightdesk.operators.versions import is_excluded_status
from freightdesk.plans.context import Job, card_job, request_job, statement_job, waybill_job
from freightdesk.plans.imports import file_summary, import_reports
from freightdesk.plans.reports import current_batch, report_text
from freightdesk.presets import KINDS
from freightdesk.session import materialize
from freightdesk.sources import checks
from freightdesk.sources import reports as R
from freightdesk.sources.tables import Tables
from freightdesk.spec import VERSION, VERSION_GROUP, rules_from_table

#: The column that holds a document's state, for each kind.
STATES = {"bill": "bill_state", "vpu": "pu_state", "nk": "card_state", "z": "request_state"}
#: Types that a column of texts may fit, in the order in which they are tried.
TYPES = (T.IntegerType(), T.DoubleType(), T.TimestampNTZType())


def report_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What each column of the readable report files holds, and which type all its cells fit.

    Texts are counted first, so each different one is tested once however often it comes.
    """
    text = report_text(spark, folder, keep=True)
    bad = materialize(R.malformed_files(text).select("file_path").distinct())
    names = R.headers(text).join(bad, "file_path", "left_anti").select(
        "file_path", "kind", F.explode("names").alias("name")).groupBy("kind", F.trim("name").alias("column_name")).agg(
        F.countDistinct("file_path").alias("files"))
    cells = R.cells(R.named_records(text, exclude=bad)).select(
        R.kind_of(F.col("file_path")).alias("kind"), F.trim("column_name").alias("column_name"), "value")
    texts = cells.where(~is_blank(F.col("value"))).groupBy("kind", "column_name", "value").agg(F.count("*").alias("cells"))
    fits = [F.when(F.bool_and(convertible("value", t)), t.simpleString()) for t in TYPES]
    profile = texts.groupBy("kind", "column_name").agg(
        F.sum("cells").alias("filled"), F.count("*").alias("distinct_values"), F.max(F.length("value")).alias("max_length"),
        F.coalesce(*fits, F.lit("string")).alias("fits"))
    rules = checks.trimmed_rules(Tables(spark, folder)["field_rules"]).join(checks.kind_sources(spark), "source").select(
        "kind", F.col("src_field").alias("column_name"), F.lit(True).alias("mapped")).distinct()
    return names.join(profile, ["kind", "column_name"], "left").join(rules, ["kind", "column_name"], "left").select(
        F.nullif("kind", F.lit("")).alias("kind"), "column_name", "files",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("filled", "distinct_values")],
        "max_length", "fits", F.coalesce("mapped", F.lit(False)).alias("mapped"))


def _field(fields: dict[str, str | None]) -> Column:
    """The cell under each kind's own column name, given by kind; NULL where the header lacks it."""
    names = F.transform("names", lambda n: F.trim(n))
    place = lambda name: F.array_position(names, F.lit(name)).cast("int")
    return F.coalesce(F.lit(None).cast("string"), *[
        F.when((F.col("kind") == kind) & (place(name) > 0), F.get("fields", place(name) - 1))
        for kind, name in fields.items() if name])


def _source_fields(field_rules: DataFrame) -> dict[str, dict[str, str | None]]:
    """The report columns with a document's number, version and state, by kind."""
    rules = [r for r in rules_from_table(field_rules) if not r.is_child]

    def of(test) -> dict[str, str | None]:
        return {k: next((r.src_field for r in rules if r.source == kind.source and test(k, r)), None) for k, kind in KINDS.items()}

    return {"number": of(lambda _, r: r.version_role == VERSION_GROUP), "version": of(lambda _, r: r.version_role == VERSION),
            "state": of(lambda k, r: r.dst_field == STATES[k])}


def document_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each document was in which state, by the report files that an import accepts.

    Only the times at which a document was reported meet in one task, each once, not all of its records.
    """
    text, rules = report_text(spark, folder, keep=True), Tables(spark, folder)["field_rules"]
    rejected = materialize(file_summary(text, rules).where("NOT accepted").select("file_path"))
    names = _source_fields(rules)
    records = R.named_records(text, exclude=rejected).withColumn("kind", R.kind_of(F.col("file_path"))).select(
        "kind", text_key(_field(names["number"])).alias("doc_key"), _field(names["version"]).alias("version"),
        text_key(_field(names["state"])).alias("state"))
    times = records.select("kind", "doc_key", "state", F.when(convertible("version", T.TimestampNTZType()),
                                                              datetime_value(F.col("version"))).alias("time")).dropna()
    times = times.groupBy("kind", "doc_key", "time").agg(F.max("state").alias("state"))
    order = Window.partitionBy("kind", "doc_key").orderBy("time")
    starts = times.withColumn("before", F.lag("state").over(order)).where("before IS NULL OR before <> state")
    return starts.select("kind", "doc_key", F.col("time").alias("valid_from"), F.lead("time").over(order).alias("valid_to"), "state")


def documents_not_imported(spark: SparkSession, folder: str) -> DataFrame:
    """Import all report files; the documents they name that no target table has then, and why."""
    text, rules = report_text(spark, folder, keep=True), Tables(spark, folder)["field_rules"]
    files = materialize(file_summary(text, rules).select("file_path", "accepted"))
    names = _source_fields(rules)
    records = R.named_records(text).withColumn("kind", R.kind_of(F.col("file_path"))).join(files, "file_path")
    once = F.lit(False)
    for kind, name in names["number"].items():
        once = once | ((F.col("kind") == kind) & (F.size(F.filter("names", lambda n: F.trim(n) == F.lit(name))) == 1))
    named = records.where(once).select("kind", "file_path", "accepted", text_key(_field(names["number"])).alias("doc_key"),
                                       _field(names["version"]).isNotNull().alias("dated"))
    documents = materialize(named.where("doc_key IS NOT NULL").groupBy("kind", "doc_key").agg(
        F.min("file_path").alias("first_file"), F.bool_or("accepted").alias("accepted"),
        F.bool_or(F.col("accepted") & F.col("dated")).alias("dated")))
    out = None
    for make in (waybill_job, statement_job, card_job, request_job):
        found = _missing_documents(make(spark, folder), text, documents)
        out = found if out is None else out.union(found)
    return out


def _missing_documents(job: Job, text: DataFrame, documents: DataFrame) -> DataFrame:
    """Import one kind's files; its documents without a row in the target table."""
    result, spec = import_reports(job, text), job.spec
    number = spec.group_rules[0].dst_field
    stored = job.header.select(number)
    if result.inserted is not None:
        stored = stored.union(result.inserted.select(number))
    missing = documents.where(F.col("kind") == job.kind.folder).join(
        stored.select(norm_text(F.col(number)).alias("doc_key")), "doc_key", "left_anti")
    spoiled = F.lit(False)
    if spec.status_field and spec.excluded_status:
        latest = latest_rows(current_batch(job.spark, job.folder, job.kind.folder), spec)
        status = latest.groupBy(norm_text(cell(spec.group_rules[0])).alias("doc_key")).agg(
            F.bool_and(is_excluded_status(spec.status_field, spec.excluded_status)).alias("spoiled"))
        missing, spoiled = missing.join(status, "doc_key", "left"), F.col("spoiled")
    reason = F.when(~F.col("accepted"), "rejected_file").when(~F.col("dated"), "no_version").when(
        spoiled, "spoiled").otherwise("failed")
    return missing.select("kind", "doc_key", reason.alias("reason"), "first_file")
