"""Table sources and sinks: Parquet folders, catalog tables, JDBC.

Tables are addressed as ``{folder}/{name}.parquet`` for folder-based
storage, which is how staged batches, target tables and the mapping are
kept.  Batches and changes go to folders of their own, and a folder that
is taken is refused, so no write removes what another one left.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.functions.convert import TEXT_LENGTH, qcol


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the session's file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any path on the session's file system matches the glob ``pattern``."""
    p, fs = _hadoop_path(spark, pattern)
    return bool(fs.globStatus(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder) on the session's file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.isFile(p))


def read_table(spark: SparkSession, source: str, name: str | None = None,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Scan a staging, target, mapping or dictionary table.

    ``read_table(spark, folder, "bills")`` reads ``folder/bills.parquet``;
    ``read_table(spark, "db.bills", fmt="table")`` reads a catalog table;
    ``fmt="jdbc"`` passes ``options`` (url, dbtable, partitionColumn,
    lowerBound, upperBound, numPartitions) to a partitioned JDBC read.
    """
    if fmt == "table":
        return spark.read.table(source)
    if fmt == "jdbc":
        reader = spark.read.format("jdbc")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    path = table_path(source, name) if name else source
    reader = spark.read
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(path)


class Tables:
    """Lazy access to the tables of one folder by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __setitem__(self, name: str, table: DataFrame) -> None:
        self._cache[name] = table

    def get(self, names: Iterable[str]) -> list[DataFrame]:
        return [self[n] for n in names]


def overlong_cells_guard(df: DataFrame, limit: int = TEXT_LENGTH,
                         columns: Iterable[str] | None = None) -> DataFrame:
    """``df`` unchanged, but failing the write on a cell over ``limit`` characters.

    Each cell is checked where it is selected: Spark would move a filter below
    the selection and compute every cell again for it.
    """
    def checked(name: str) -> Column:
        error = F.raise_error(F.lit(f"cell longer than {limit} characters in column {name}"))
        return F.when(F.length(qcol(name)) > limit, error).otherwise(qcol(name))

    return df.withColumns({c: checked(c) for c in columns or df.columns})


def stage(df: DataFrame, path: str, limit: int = TEXT_LENGTH, fmt: str = "parquet",
          options: dict | None = None, columns: Iterable[str] | None = None) -> str:
    """Write ``df`` (all text) as the staging table at ``path``, which must be free.

    A cell of ``columns`` (all by default) over ``limit`` characters fails the
    write, as a staging column of that width would.  ``fmt="jdbc"`` empties the
    database table that ``options`` name and fills it again.
    """
    writer = overlong_cells_guard(df, limit, columns).write
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if fmt == "jdbc":
        writer.mode("overwrite").option("truncate", True).format("jdbc").save()
    else:
        writer.format(fmt).save(path)
    return path


def append_rows(df: DataFrame, target: DataFrame) -> DataFrame:
    """``target`` plus ``df``'s rows by column name; unmapped columns are NULL."""
    return target.unionByName(df, allowMissingColumns=True).select(
        *[qcol(c) for c in target.columns])


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> str:
    """Write ``df`` to ``path`` and return the path; a path that is taken is refused unless ``mode`` says otherwise."""
    df.write.mode(mode).format(fmt).save(path)
    return path
