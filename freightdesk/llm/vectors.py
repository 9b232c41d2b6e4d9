"""Vector columns: which vectors are usable, and their values as matrices inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Values that a task turns into one matrix at a time.
BLOCK_VALUES = 1 << 20


def usable(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows with a whole vector, and the vectors' length.

    Null and empty vectors and those with a null or non-finite entry are left
    out. So are vectors of any length but the commonest; of lengths that are
    equally common, the longest counts. The length is 0 where no row is left.
    """
    finite = rows.where((F.size(column) > 0) & F.forall(
        column, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    lengths = finite.groupBy(F.size(column).alias("length")).count()
    top = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = top["length"] if top else 0
    return finite.where(F.size(column) == length), length


def blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with the matrix of their vectors, one row each."""
    for batch in batches:
        step = max(1, BLOCK_VALUES // max(1, len(batch.column(column)[0]))) if batch.num_rows else 1
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            values = part.column(column).flatten().to_numpy(zero_copy_only=False)
            yield part, values.reshape(part.num_rows, -1)


def with_computed(rows: DataFrame, column: str, added: str,
                  compute: Callable[[np.ndarray], list[pa.Array]]) -> DataFrame:
    """``rows`` with new columns, computed from blocks of the vectors, in place of the vectors.

    ``added`` names the new columns and their types; columns of these names are replaced.
    """
    new = T.StructType.fromDDL(added)
    others = [c for c in rows.columns if c != column and c not in new.names]
    names = [*others, *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in blocks(batches, column):
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *compute(matrix)], names=names)

    schema = T.StructType([rows.schema[c] for c in others] + new.fields)
    return rows.select(*[F.col(f"`{c}`") for c in (*others, column)]).mapInArrow(run, schema)


def largest_integer(length: int) -> int:
    """The bound on whole-number entries that keeps squared distances of such vectors in 64 bits."""
    return isqrt((1 << 62) // max(1, length)) // 2
