"""Change logs, set operations on them, and per-step summaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightdesk.functions.convert import qcol

STEP_SCHEMA = T.StructType([
    T.StructField("step_no", T.IntegerType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("rows_affected", T.LongType()),
    T.StructField("error", T.StringType()),
])


@dataclass
class StepResult:
    """Outcome of one load step: what it touched, how many rows, any error."""

    step_no: int
    table_name: str
    operation: str
    rows_affected: int = 0
    error: str | None = None
    rows: DataFrame | None = None


def last_changes(rows: DataFrame | None, table_name: str, id_col: str, op: str,
                 spark: SparkSession | None = None) -> DataFrame:
    """The change log of one step: ``(table_name, row_id, op)`` per touched row.

    A step that touched nothing has an empty log, never a missing one.
    """
    if rows is None:
        if spark is None:
            raise ValueError("an empty log needs a session")
        schema = "table_name string, row_id bigint, op string"
        return spark.createDataFrame([], schema)
    return rows.select(F.lit(table_name).alias("table_name"),
                       qcol(id_col).cast("bigint").alias("row_id"), F.lit(op).alias("op"))


def keys_except(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct keys of ``a`` that ``b`` lacks."""
    return a.select(qcol(key)).subtract(b.select(qcol(key)))


def rows_for_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Whole rows of ``df`` whose key is in ``keys_df`` (semi-join)."""
    return df.join(keys_df.select(qcol(key)), key, "left_semi")


def union_changes(inserted: DataFrame, updated: DataFrame) -> DataFrame:
    """All rows of both logs by column name; equal rows are not merged."""
    return inserted.unionByName(updated)


def concat_logs(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack logs by column name; columns missing from a log are NULL there."""
    frames = list(frames)
    if not frames:
        raise ValueError("no logs to concatenate")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct union by column name."""
    return a.unionByName(b).distinct()


def net_changes(inserted: DataFrame | None, updated: DataFrame | None, key: str,
                op_col: str = "op") -> DataFrame:
    """One entry per id: inserted ('I'), else updated ('U').

    A row inserted and then updated in the same run appears once, as an
    insert.  Either log may be absent (``None``), but not both.
    """
    if inserted is None and updated is None:
        raise ValueError("at least one log is needed")
    if inserted is None:
        return updated.withColumn(op_col, F.lit("U"))
    ins = inserted.withColumn(op_col, F.lit("I"))
    if updated is None:
        return ins
    upd = updated.join(inserted.select(qcol(key)), key, "left_anti").withColumn(op_col, F.lit("U"))
    return ins.unionByName(upd)


def load_summary(spark: SparkSession, steps: Sequence[StepResult],
                 extra: dict | None = None) -> DataFrame:
    """One row per step: step_no, table_name, operation, rows_affected, error."""
    rows = [(s.step_no, s.table_name, s.operation, int(s.rows_affected), s.error) for s in steps]
    df = spark.createDataFrame(rows, STEP_SCHEMA)
    for name, value in (extra or {}).items():
        df = df.select(F.lit(value).alias(name), *df.columns)
    return df
