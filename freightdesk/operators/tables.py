"""Small table operators: slices, lookups, distinct lists, sorting, paging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freightdesk.functions.convert import qcol
from freightdesk.operators.ids import files_of, placed
from freightdesk.session import materialize

ALL = "</>"
#: Pages that end later than this are read from rows written in order.
FRONT_ROWS = 100_000


def select_where(df: DataFrame, column: Column | str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``; every row when ``value`` is None.

    ``column`` may be an expression, e.g. a trimmed text column.  A NULL cell
    never equals the value.
    """
    if value is None:
        return df
    c = qcol(column) if isinstance(column, str) else column
    return df.filter(c == F.lit(value))


def label_costs(df: DataFrame, dictionary: DataFrame, cost_col: str = "cost_id",
                name_col: str = "cost_name") -> DataFrame:
    """Add the cost name for a nullable cost id (left join to the dictionary).

    No row is dropped; a dictionary id appearing twice would repeat rows, so
    the dictionary is reduced to one name per id first.
    """
    names = dictionary.groupBy(qcol(cost_col).alias(cost_col)).agg(
        F.min(qcol(name_col)).alias(name_col))
    return df.join(names, cost_col, "left").select(
        *[qcol(c) for c in df.columns], qcol(name_col))


def distinct_values(df: DataFrame, column: Column | str, name: str | None = None) -> DataFrame:
    """A column's distinct values (NULL included once)."""
    c = qcol(column) if isinstance(column, str) else column
    alias = name or (column if isinstance(column, str) else "value")
    return df.select(c.alias(alias)).distinct()


def union_with_all(values: DataFrame, all_value: str = ALL) -> DataFrame:
    """Distinct values plus the 'all sources' entry."""
    col = values.columns[0]
    spark = values.sparkSession
    extra = spark.createDataFrame([(all_value,)], f"`{col}` string")
    return values.unionByName(extra).distinct()


def sorted_by(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Sort ascending, NULLs last."""
    cols = [(qcol(c) if isinstance(c, str) else c).asc_nulls_last() for c in columns]
    return df.orderBy(*cols)


def page(df: DataFrame, order: Sequence[Column | str], start: int, count: int,
         position: str = "position") -> DataFrame:
    """Rows ``start + 1 .. start + count`` of ``df`` in ``order``, with their position.

    The order is required: paging without one is not repeatable.  A page near
    the front is a top-k of at most ``start + count`` rows.  For one further
    back the rows are written in order, and of the files only those that hold
    the page are read.
    """
    if not order:
        raise ValueError("paging needs an order")
    cols = [(qcol(c) if isinstance(c, str) else c) for c in order]
    if start + count > FRONT_ROWS:
        base = materialize(df.orderBy(*cols))
        files = [f for f in files_of(base) if f[1] < start + count and f[1] + f[2] > start]
        own = base.filter(F.col("_metadata.file_name").isin([name for name, *_ in files]))
        return placed(own, files, position).filter(F.col(position).between(start + 1, start + count))
    top = df.orderBy(*cols).limit(start + count)
    ranked = top.withColumn(position, F.row_number().over(Window.orderBy(*cols)))
    return ranked.filter(F.col(position) > start).select(
        F.col(position).cast("bigint").alias(position), *[qcol(c) for c in df.columns])
