"""Streaming jobs: parse report records, keep latest waybill state, import files.

All three are Structured Streaming queries over a Parquet source with a
``foreachBatch`` sink.  Progress lives in the query's checkpoint, so a
restarted stream resumes after the last committed micro-batch; every batch
function is idempotent, so the replay of a batch that failed halfway writes
the same result again.

* Report records may arrive in any order, a header after its data.  Each
  batch appends its records to a landed table partitioned by a hash bucket
  of the file path, recomputes the cells of only the files it touched from
  everything landed for them, and replaces the touched buckets of the
  output (dynamic partition overwrite).  A file found to be barred loses
  its earlier cells.
* Latest waybill state lies in the rows that batches added: each batch writes
  its own latest rows and nothing else, and reading picks the latest of all.
  Now and then they are merged into one.
* Waybill imports load each file once, as one import, when a batch brings
  nothing more of it.  Until then its records wait.  A ledger of the records
  seen, partitioned like the landed records, tells copies from new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.functions.convert import convert, norm_text
from freightdesk.operators.versions import latest_version
from freightdesk.plans.context import Job, waybill_job
from freightdesk.plans.history import tables_after
from freightdesk.plans.imports import import_reports
from freightdesk.session import materialize, new_run_dir
from freightdesk.sources import reports as R
from freightdesk.sources.tables import is_file, path_exists, table_path, write_table

BUCKETS = 64
#: Files that wait are taken together up to this size: every batch costs several jobs, however little it brings.
BATCH_BYTES = 1 << 30
#: Batches after which a stream's changes are merged; an even number.
MERGE_EVERY = 100
CELL_COLUMNS = ["file_path", "record_no", "position", "column_name", "value"]
CELL_TYPES = [("file_path", "string"), ("record_no", "int"), ("position", "int"),
              ("column_name", "string"), ("value", "string")]


def source_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A Parquet folder (or single file) read as a stream, up to ``batch_bytes`` of files (at least one) per batch."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_to_end(df: DataFrame, fn, checkpoint: str) -> None:
    """Run a ``foreachBatch`` stream over everything available, then stop."""
    q = (df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def write_again(df: DataFrame, path: str) -> None:
    """Write what a batch adds to its stream's own folder; what a failed attempt at the batch left there is replaced."""
    write_table(df, path, "overwrite")


# -- report records -----------------------------------------------------------

def path_bucket(path: Column, buckets: int) -> Column:
    """A hash bucket of a file path, the partition column of stream tables."""
    return F.pmod(F.xxhash64(path), F.lit(buckets)).cast("int")


def cells_batch(landed: str, output: str, buckets: int = BUCKETS):
    """The batch function of the report-record stream.

    Landed records and output cells are partitioned by a hash bucket of
    the file path, so the number of folders stays bounded however many
    files arrive.  A batch reads only its touched buckets (partition
    pruning), recomputes the cells of the files it touched from everything
    landed for them, keeps the other files' cells of those buckets, and
    overwrites the touched buckets.  One marker row per touched bucket
    makes sure a bucket is replaced even when none of its files has cells
    left (all barred).
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recs = batch.select("file_path", "record_no", "record",
                            path_bucket(F.col("file_path"), buckets).alias("__bucket"))
        recs.write.mode("append").partitionBy("__bucket").parquet(landed)
        touched = batch.select("file_path").distinct()
        hit = [r[0] for r in recs.select("__bucket").distinct().collect()]
        every = spark.read.parquet(landed).filter(F.col("__bucket").isin(hit)).join(
            touched, "file_path", "left_semi").drop("__bucket")
        text = R.decoded(every, dedupe=True)
        bad = R.barred_files(R.malformed_files(text), [R.DUPLICATE_HEADER, R.WIDE_RECORD])
        cells = R.cells(R.named_records(text, exclude=bad)).select(
            *CELL_COLUMNS, path_bucket(F.col("file_path"), buckets).alias("__bucket"))
        marker = spark.createDataFrame([(b,) for b in hit], "__bucket int").select(
            *[F.lit(None).cast(t).alias(c) for c, t in CELL_TYPES], "__bucket")
        out = cells.unionByName(marker)
        if path_exists(spark, output):
            kept = spark.read.parquet(output).filter(
                F.col("__bucket").isin(hit) & F.col("file_path").isNotNull()).join(
                touched, "file_path", "left_anti")
            out = kept.select(*CELL_COLUMNS, "__bucket").unionByName(out)
        out = materialize(out)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("__bucket").parquet(output))

    return process


def parse_record_stream(spark: SparkSession, source: DataFrame, run: str) -> DataFrame:
    """Run the report-record stream to the end; the current cells."""
    landed, output = f"{run}/landed", f"{run}/cells"
    run_to_end(source, cells_batch(landed, output), f"{run}/checkpoint")
    if not path_exists(spark, output):
        return spark.createDataFrame([], "file_path string, record_no int, position int, "
                                         "column_name string, value string")
    return spark.read.parquet(output).filter(F.col("position").isNotNull()).select(*CELL_COLUMNS)


def stream_report_records(spark: SparkSession, folder: str) -> DataFrame:
    """Report records read as a stream and parsed into named cells."""
    source = source_stream(spark, table_path(folder, "report_records"))
    return parse_record_stream(spark, source, new_run_dir(spark, "stream-records"))


# -- latest waybill state -------------------------------------------------------

def state_batch(state: str, group: str, version: str, vtype):
    """The batch function of the latest-state stream.

    A batch writes rows in proportion to its own.  Every ``MERGE_EVERY``
    batches a new series starts with the state that the one before it left.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        series, number = divmod(batch_id, MERGE_EVERY)
        if series and not number:
            before = latest_state(batch.sparkSession.read.parquet(f"{state}/series={series - 1}").drop("batch"))
            write_again(before, f"{state}/series={series}/batch=-1")
        rows = batch.select("*", norm_text(F.col(group)).alias("__key"), F.col(version).alias("__version"))
        # Many rows share a version, so each text is read as a date once for its key, not for every row.
        versions = materialize(rows.select("__key", "__version").distinct().withColumn(
            "__ts", convert(F.col("__version"), vtype)))
        latest = rows.join(latest_state(versions), ["__key", "__version"]).select(*batch.columns, "__key", "__ts")
        write_again(latest, f"{state}/series={series}/batch={batch_id}")

    return process


def latest_state(rows: DataFrame) -> DataFrame:
    """The rows with the greatest ``__ts`` of their ``__key``, ties and repeats included."""
    return latest_version(rows, ["__key"], ["__ts"])


def current_state(spark: SparkSession, state: str) -> DataFrame:
    """The latest rows of every key, from the last series of batches."""
    rows = spark.read.parquet(state)
    last = rows.groupBy("series").agg(F.count_distinct("batch").alias("batches")).orderBy(F.desc("series")).first()
    if last is None:
        return rows
    rows = rows.where(F.col("series") == last.series)
    # What a single batch wrote is the latest already.
    return rows if last.batches == 1 else latest_state(rows)


def stream_latest_waybill_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each waybill's latest version by date, kept as staged rows stream in."""
    job = waybill_job(spark, folder)
    spec = job.spec
    g, v = spec.group_rules[0], spec.version_rules[0]
    vtype = spec.header.field(v.dst_field).dataType
    path = table_path(folder, "bill_stage")
    cols = spark.read.parquet(path).columns
    run = new_run_dir(spark, "stream-latest")
    state = f"{run}/state"
    run_to_end(source_stream(spark, path), state_batch(state, g.src_field, v.src_field, vtype),
               f"{run}/checkpoint")
    if not path_exists(spark, state):
        return spark.read.parquet(path).limit(0)
    return current_state(spark, state).select(*cols)


# -- waybill imports --------------------------------------------------------------

def targets_before(job: Job, run: str, turn: int) -> tuple[str, int, DataFrame, DataFrame]:
    """Where a turn writes its changes, its number there, and the targets that it meets.

    Every ``MERGE_EVERY`` turns the targets are written whole and the
    changes start anew, so reading them never has to merge more than that.
    """
    spark, kind = job.spark, job.kind
    series, number = divmod(turn, MERGE_EVERY)

    def folder(series: int) -> str:
        return f"{run}/tables/{series:05d}"

    def tables(series: int, loads: int) -> tuple[DataFrame, DataFrame]:
        base = [spark.read.parquet(f"{folder(series)}/{name}-whole") if series else job[name]
                for name in (kind.header, kind.child)]
        return tables_after(kind, *base, folder(series), loads)

    if series and not number:
        for name, table in zip((kind.header, kind.child), tables(series - 1, MERGE_EVERY)):
            write_again(table, f"{folder(series)}/{name}-whole")
    return folder(series), number, *tables(series, number)


def last_turn(spark: SparkSession, run: str) -> int:
    """The last turn that was finished, -1 before the first."""
    path = f"{run}/finished"
    found = spark.read.parquet(path).agg(F.max("turn")).first()[0] if path_exists(spark, path) else None
    return -1 if found is None else found


def unseen_records(batch: DataFrame, ledger: str, turn: int, buckets: int = BUCKETS) -> DataFrame:
    """The records of ``batch`` that no earlier turn has seen; they are added to the ledger.

    Only the ledger's buckets of the batch's files are read.  It keeps headers
    whole: records that come after their file was imported are given its header again.
    """
    spark, key = batch.sparkSession, ["file_path", "record_no"]
    bucket = path_bucket(F.col("file_path"), buckets)
    records = materialize(batch.dropDuplicates(key).withColumn("bucket", bucket))
    new = records.drop("bucket")
    if path_exists(spark, ledger):
        hit = [r[0] for r in records.select("bucket").distinct().collect()]
        seen = spark.read.parquet(ledger).where(F.col("bucket").isin(hit) & (F.col("turn") < turn)).drop("bucket", "turn")
        new = materialize(new.join(seen, key, "left_anti"))
        headers = seen.where("record_no = 0").distinct()
        new = materialize(new.unionByName(headers.join(new.select("file_path").distinct(), "file_path", "left_semi")))
    kept = new.select(*key, F.when(F.col("record_no") == 0, F.col("record")).alias("record"),
                      F.lit(turn).alias("turn"), bucket.alias("bucket"))
    kept.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(ledger)
    return new


def import_turn(spark: SparkSession, folder: str, run: str, batch: DataFrame, turn: int, last: bool = False) -> None:
    """Take in a batch of records and import the waiting files that it brings nothing new of.

    A file without its header goes on waiting.  ``last`` imports every file
    whose header is there.  A turn that was finished is not repeated, and one
    that failed halfway replaces what it wrote.
    """
    before = last_turn(spark, run)
    if before >= turn:
        return
    bills = batch.filter(R.kind_of(F.col("file_path")) == "bill").select("file_path", "record_no", "record")
    new = unseen_records(bills, f"{run}/ledger", turn)
    waiting = spark.read.parquet(f"{run}/waiting/turn={before}") if before >= 0 else new.limit(0)
    every = materialize(waiting.unionByName(new).dropDuplicates(["file_path", "record_no"]))
    due = every.where("record_no = 0").select("file_path")
    if not last:
        due = due.join(new.select("file_path").distinct(), "file_path", "left_anti")
    due = materialize(due)
    write_again(every.join(due, "file_path", "left_anti"), f"{run}/waiting/turn={turn}")
    whole = materialize(R.decoded(every.join(due, "file_path", "left_semi")))
    job = waybill_job(spark, folder)
    tables, number, job.tables["bills"], job.tables["bill_cars"] = targets_before(job, run, turn)
    if not due.isEmpty():
        result = import_reports(job, whole, tables, number, "overwrite")
        write_again(result.changes, f"{run}/changes/turn={turn}")
        write_again(whole.groupBy("file_path").agg(F.count("*").alias("records")), f"{run}/imports/turn={turn}")
    write_again(spark.range(1), f"{run}/finished/turn={turn}")


def import_stream(spark: SparkSession, folder: str, source: DataFrame, run: str) -> None:
    """Import the waybill files in everything that ``source`` has, then those still waiting.

    Batches take the even turns, so that a stream that goes on later with more
    batches finds its turns free.
    """
    run_to_end(source, lambda batch, batch_id: import_turn(spark, folder, run, batch, 2 * batch_id), f"{run}/checkpoint")
    if (done := last_turn(spark, run)) >= 0:
        nothing = spark.createDataFrame([], R.RECORD_SCHEMA)
        import_turn(spark, folder, run, nothing, done | 1, last=True)


def stream_waybill_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Waybill report files imported as they land; the changes and the batch after which each was made."""
    run = new_run_dir(spark, "stream-imports")
    import_stream(spark, folder, source_stream(spark, table_path(folder, "report_records")), run)
    path = f"{run}/changes"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "batch_id long, table_name string, bill_num string, "
                                         "dep_st int, car_num int, op string")
    return spark.read.parquet(path).select(F.floor(F.col("turn") / 2).alias("batch_id"), "table_name", "bill_num",
                                           "dep_st", "car_num", "op")
