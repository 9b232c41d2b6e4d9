"""Report-file jobs over a folder holding ``report_records`` and ``field_rules``.

``report_records`` holds one row per CR-terminated record of every report
file: ``(file_path, record_no, record)``, the record as windows-1251 bytes.
These jobs decode and split the records, audit headers, quarantine files
that must not be loaded, and stage the acceptable waybill files.
"""

from __future__ import annotations

from datetime import datetime, timezone
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.plans.context import waybill_job
from freightdesk.session import materialize, new_run_dir, output_root
from freightdesk.sources import checks
from freightdesk.sources import reports as R
from freightdesk.sources.tables import Tables, path_exists, stage, write_table

RECORDS = "report_records"
TARGETS = ("bills", "bill_cars", "statements", "statement_costs", "cards", "requests")


def report_text(spark: SparkSession, folder: str, kind: str | None = None,
                keep: bool = False) -> DataFrame:
    """Decoded records of every report file, or of one kind's folder.

    With ``keep`` the decoded records are written once and read back, for
    jobs that use them several times (cells, quarantine checks, staging);
    otherwise each use re-reads the raw records, which lets a header-only
    job read just the header records.
    """
    text = R.decoded(Tables(spark, folder)[RECORDS])
    if kind is not None:
        text = text.filter(R.kind_of(F.col("file_path")) == kind)
    return materialize(text) if keep else text


def read_report_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every readable report file, named by the file's header.

    Files that can't be read are listed with the reason, and with the column
    that a header repeats, in ``unreadable_report_files`` of a new run folder.
    """
    text = report_text(spark, folder, keep=True)
    path = write_table(unreadable_files(text), f"{new_run_dir(spark, 'read-reports')}/unreadable_report_files")
    bad = spark.read.parquet(path).select("file_path").distinct()
    return R.cells(R.named_records(text, exclude=bad))


def unreadable_files(text: DataFrame) -> DataFrame:
    """Files whose cells can't be named: ``(file_path, reason, first_record, column_name)``."""
    bad = R.malformed_files(text).filter(F.col("reason").isin(R.DUPLICATE_HEADER, R.WIDE_RECORD))
    repeated = R.headers(text).select("file_path", R.duplicated_name(F.col("names")).alias("column_name"))
    return bad.join(repeated, "file_path", "left").withColumn(
        "column_name", F.when(F.col("reason") == R.DUPLICATE_HEADER, F.col("column_name")))


def report_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header audit: each column of each file with its position and repeats."""
    return R.header_audit(R.headers(report_text(spark, folder)))


def report_noise_records(spark: SparkSession, folder: str) -> DataFrame:
    """Data records a reader drops, with the reason."""
    return R.noise_records(report_text(spark, folder))


def malformed_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine list of files with every reason that bars them; also written."""
    bad = R.malformed_files(report_text(spark, folder))
    path = write_table(bad, f"{new_run_dir(spark, 'quarantine')}/malformed_report_files")
    return spark.read.parquet(path)


def missing_mapped_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped source columns each report file's header lacks."""
    t = Tables(spark, folder)
    return checks.missing_fields(R.headers(report_text(spark, folder)), t["field_rules"])


def missing_field_list(spark: SparkSession, folder: str) -> DataFrame:
    """One line per file naming its missing mapped columns in rule order."""
    return checks.missing_list(missing_mapped_fields(spark, folder))


def overlong_report_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells longer than the 255-character staging width."""
    return R.overlong_cells(report_text(spark, folder))


def report_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Report files grouped by exact header layout per kind."""
    return R.layouts(R.headers(report_text(spark, folder)))


def quarantine_files(text: DataFrame, field_rules: DataFrame, folder_name: str) -> DataFrame:
    """One kind's files that must not be loaded: ``(file_path, reason, first_record)``.

    A file is rejected when it is malformed for any reason (one row per
    reason) or lacks a mapped column (reason ``missing_field``).
    """
    text = text.filter(R.kind_of(F.col("file_path")) == folder_name)
    malformed = R.malformed_files(text)
    missing = checks.missing_fields(R.headers(text), field_rules)
    miss = missing.groupBy("file_path").agg(F.lit("missing_field").alias("reason"),
                                            F.lit(0).alias("first_record"))
    return malformed.unionByName(miss)


def accepted_records(text: DataFrame, quarantine: DataFrame, folder_name: str) -> DataFrame:
    """Kept, named records of one kind's files that the quarantine list does not name."""
    text = text.filter(R.kind_of(F.col("file_path")) == folder_name)
    return R.named_records(text, exclude=quarantine.select("file_path").distinct())


def write_quarantine(text: DataFrame, field_rules: DataFrame, folder_name: str,
                     path: str) -> DataFrame:
    """Write one kind's quarantine list to ``path`` and return the written copy.

    The checks run once; excluding the rejected files then reads the small
    written list instead of repeating them.
    """
    write_table(quarantine_files(text, field_rules, folder_name), path)
    return text.sparkSession.read.parquet(path)


def stage_batch(spark: SparkSession, folder: str, kind: str, batch: DataFrame, columns: list[str], run: str) -> DataFrame:
    """Stage ``batch`` in the run's own folder and make it the current batch of ``folder`` and kind.

    Earlier batches stay where they are, so results that read them still can.
    Each entry of the list of batches has a folder of its own, so imports may run at once.
    """
    path = stage(batch, f"{run}/staged/{kind}", columns=columns)
    pointer = spark.createDataFrame([(folder, path, datetime.now(timezone.utc))], "folder string, path string, staged timestamp")
    write_table(pointer.coalesce(1), f"{_pointer(spark, folder, kind)}/entry={uuid4().hex}")
    return spark.read.parquet(path)


def current_batch(spark: SparkSession, folder: str, kind: str) -> DataFrame | None:
    """The batch that was staged last from the report files of ``folder`` and kind, if any."""
    pointer = _pointer(spark, folder, kind)
    if not path_exists(spark, pointer):
        return None
    return spark.read.parquet(spark.read.parquet(pointer).agg(F.max_by("path", "staged")).first()[0])


def _pointer(spark: SparkSession, folder: str, kind: str) -> str:
    return f"{output_root(spark)}/staging/{sha256(folder.rstrip('/').encode()).hexdigest()[:16]}/{kind}"


def stage_waybill_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptable waybill files as one all-text batch in the staged waybill columns.

    The batch becomes the folder's current one and is returned from what was
    written.
    """
    job = waybill_job(spark, folder)
    columns = job["bill_stage"].columns
    text = report_text(spark, folder, "bill", keep=True)
    run = new_run_dir(spark, "stage-waybills")
    quarantine = write_quarantine(text, job["field_rules"], "bill", f"{run}/quarantine")
    batch = R.by_name(accepted_records(text, quarantine, "bill"), columns)
    return stage_batch(spark, folder, "bill", batch, columns, run).select("file_path", "record_no", *columns)


def conversion_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped report cells that cannot be converted to their target type."""
    t = Tables(spark, folder)
    text = report_text(spark, folder, keep=True)
    bad = R.barred_files(R.malformed_files(text), [R.DUPLICATE_HEADER, R.WIDE_RECORD])
    cells = R.cells(R.named_records(text, exclude=bad)).withColumn(
        "kind", R.kind_of(F.col("file_path")))
    return checks.conversion_failures(cells, t["field_rules"], {n: t[n] for n in TARGETS})


def mapping_spec_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Rules or sources of the mapping that would make a load invalid."""
    t = Tables(spark, folder)
    return checks.spec_findings(t["field_rules"], {n: t[n] for n in TARGETS})
