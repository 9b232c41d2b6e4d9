"""Target tables as one or more loads leave them, with only the changes written.

Parquet tables can't be updated in place, and a target is far larger than a
batch.  So load number ``n`` into a folder writes only

    {folder}/{table}/inserted/load={n}   its new rows
    {folder}/{table}/updated/load={n}    ids and new values of rows that it overwrote
    {folder}/{table}/deleted/load={n}    ids of rows that it deleted
    {folder}/steps/load={n}              the outcome of each step

and the target is read as its base table with the changes applied.  A number
that is taken is refused.  Only a caller that repeats its own failed load gives
the mode ``overwrite``, which replaces what the first attempt wrote.

A target kept by id (``keep_by_id``) lies in buckets of its ids. Changes then
come to the buckets of their rows, and the target itself is not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.functions.convert import qcol
from freightdesk.operators.changes import STEP_SCHEMA
from freightdesk.operators.merge import apply_updates
from freightdesk.plans.loads import LoadResult
from freightdesk.presets import Kind
from freightdesk.session import output_root
from freightdesk.sources.tables import matches, path_exists, write_table

#: A number above that of any load.
LAST = 1 << 31
#: The write mode that refuses a folder that is taken.
NEW = "errorifexists"


def with_all_columns(rows: DataFrame, target: DataFrame, *more: Column) -> DataFrame:
    """``rows`` with the columns of ``target`` in its types, unmapped ones NULL, and then ``more``."""
    return rows.select(*[(qcol(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in target.schema], *more)


def write_inserted(rows: DataFrame | None, target: DataFrame, folder: str, number: int = 0,
                   mode: str = NEW) -> None:
    """Write a load's new rows with all columns of ``target``."""
    rows = target.limit(0) if rows is None else rows
    write_table(with_all_columns(rows, target), f"{folder}/inserted/load={number}", mode)


def write_updated(matches: DataFrame | None, target: DataFrame, id_col: str, columns: Sequence[str],
                  folder: str, number: int = 0, mode: str = NEW) -> None:
    """Write the ids and new ``columns`` of the rows that a load overwrote."""
    rows = target.limit(0) if matches is None else matches
    write_table(rows.select(*[qcol(c) for c in (id_col, *columns)]), f"{folder}/updated/load={number}", mode)


def write_deleted(ids: DataFrame, id_col: str, folder: str, number: int = 0) -> None:
    """Write the ids, the only column of ``ids``, of the rows that a load deleted."""
    write_table(ids.toDF(id_col), f"{folder}/deleted/load={number}")


def with_changes(target: DataFrame, id_col: str, folder: str, loads: int = 1) -> DataFrame:
    """``target`` as the loads numbered below ``loads`` left it.

    Of several updates to a row, the last one holds.  A query that needs no
    updated column skips their join.  Ids are never used again, so a deleted
    row stays deleted.
    """
    spark = target.sparkSession

    def written(change: str) -> DataFrame | None:
        path = f"{folder}/{change}"
        return spark.read.parquet(path).filter(F.col("load") < loads) if path_exists(spark, path) else None

    inserted, updated, deleted = written("inserted"), written("updated"), written("deleted")
    # Stored and inserted rows are joined apart, as only the stored ones may lie in buckets.
    parts = [target] if inserted is None else [target, inserted.select(*[qcol(c) for c in target.columns])]
    if updated is not None:
        columns = [c for c in updated.columns if c not in (id_col, "load")]
        last = updated.groupBy(id_col).agg(
            F.max_by(F.struct(*[qcol(c) for c in columns]), "load").alias("__last")).select(id_col, "__last.*")
        parts = [apply_updates(part, last, id_col, columns) for part in parts]
    if deleted is not None:
        parts = [part.join(deleted.select(id_col), id_col, "left_anti").select(*[qcol(c) for c in target.columns])
                 for part in parts]
    return parts[0] if inserted is None else parts[0].unionByName(parts[1])


def keep_by_id(table: DataFrame, id_col: str, name: str, path: str, buckets: int) -> DataFrame:
    """Write ``table`` to ``path`` in buckets of its ids, as catalog table ``name``, and read it back.

    With about 100 MB to a bucket, changes to any share of the rows are applied
    bucket by bucket.  A name or folder that is taken is refused.
    """
    spark = table.sparkSession
    (table.repartition(buckets, id_col).write.option("path", path)
     .bucketBy(buckets, id_col).sortBy(id_col).saveAsTable(name))
    return spark.table(name)


def write_changes(result: LoadResult, folder: str, number: int = 0, mode: str = NEW) -> None:
    """Write what one load changed and the outcome of its steps under ``folder``."""
    kind = result.kind
    header = result.tables[kind.header]
    write_table(result.summary(header.sparkSession), f"{folder}/steps/load={number}", mode)
    write_inserted(result.inserted, header, f"{folder}/{kind.header}", number, mode)
    if result.update_columns:
        write_updated(result.matched, header, kind.header_id, result.update_columns,
                      f"{folder}/{kind.header}", number, mode)
    if kind.child in result.tables:
        write_inserted(result.children, result.tables[kind.child], f"{folder}/{kind.child}", number, mode)


def tables_after(kind: Kind, header: DataFrame, child: DataFrame | None, folder: str,
                 loads: int = 1) -> tuple[DataFrame, DataFrame | None]:
    """A kind's header and child tables as the loads numbered below ``loads`` left them."""
    return (with_changes(header, kind.header_id, f"{folder}/{kind.header}", loads),
            child if child is None else with_changes(child, kind.child_id, f"{folder}/{kind.child}", loads))


def load_outcomes(spark: SparkSession, root: str | None = None) -> DataFrame:
    """What each step of every load under ``root`` did, or why it failed.

    ``root`` is the session's output folder unless given. ``folder`` names the
    load's own folder there, as ``tables_after`` takes it, and ``load`` its
    number in it. A load that never started has no rows.
    """
    root = (root or output_root(spark)).rstrip("/")
    # A stream keeps the changes of its imports one level further down.
    found = [p for p in (f"{root}/*/steps/load=*", f"{root}/*/tables/*/steps/load=*") if matches(spark, p)]
    if not found:
        return spark.createDataFrame([], STEP_SCHEMA).select(
            F.lit("").alias("folder"), F.lit(0).alias("load"), "*")
    steps = spark.read.schema(STEP_SCHEMA).option("recursiveFileLookup", True).parquet(*found)
    place = r"([^/]+(?:/tables/[^/]+)?)/steps/load=(\d+)/"
    # Spark gives paths as URLs, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return steps.select(F.regexp_extract(path, place, 1).alias("folder"),
                        F.regexp_extract(path, place, 2).cast("int").alias("load"), *steps.columns)
