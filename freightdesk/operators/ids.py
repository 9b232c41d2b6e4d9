"""Surrogate ids: unique, gap-free, increasing after the largest stored id.

The rows are first written as Parquet and read back.  A row's place is its
file and its index in that file, which stay the same however Spark splits
the files into partitions, so an id never changes when the rows are read
again.  Rows are counted per file, and each file's ids start after those of
the files before it.  The counts have one row per written file: their number
follows that of the write's tasks, not the data.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightdesk.session import materialize


def max_id(table: DataFrame, id_col: str) -> int:
    """The largest id stored in ``table`` (0 for an empty table)."""
    row = table.agg(F.max(F.col(id_col)).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_ids(df: DataFrame, start: int, id_col: str) -> DataFrame:
    """Prepend ``id_col`` holding ``start + 1, start + 2, ...`` to every row."""
    return assign_ids_counted(df, start, id_col)[0]


def files_of(base: DataFrame) -> list[tuple[str, int, int]]:
    """For each file of a written table, in order: its name, the rows before it and its own."""
    counts = base.groupBy(F.col("_metadata.file_name").alias("__file")).count().orderBy("__file").collect()
    before = accumulate((rows for _, rows in counts), initial=0)
    return [(file, start, rows) for (file, rows), start in zip(counts, before)]


def placed(base: DataFrame, files: list[tuple[str, int, int]], name: str, first: int = 1) -> DataFrame:
    """The rows in ``files`` with their place among all rows, counted from ``first``, as ``name``.

    The list of files goes to the rows: Spark can't tell that it is short, and would shuffle them all for it.
    """
    columns = [F.col(f"`{c}`") for c in base.columns]
    schema = T.StructType([
        T.StructField("__file", T.StringType(), False),
        T.StructField("__start", T.LongType(), False),
    ])
    table = base.sparkSession.createDataFrame([(file, start + first) for file, start, _ in files], schema)
    tagged = base.select(F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"), *columns)
    return tagged.join(F.broadcast(table), "__file").select((F.col("__start") + F.col("__row")).cast("bigint").alias(name), *columns)


def assign_ids_counted(df: DataFrame, start: int, id_col: str) -> tuple[DataFrame, int]:
    """``assign_ids`` that also returns the number of rows, known from the file counts."""
    base = materialize(df)
    files = files_of(base)
    return placed(base, files, id_col, start + 1), sum(rows for *_, rows in files)
