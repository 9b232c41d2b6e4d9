"""Best-fit packing of pieces into sequences, planned on a histogram of lengths.

Best-fit decreasing puts the longest piece first, each where it leaves the
least room. Pieces of one length are alike, so the plan handles them by count:
runs of sequences with the same room take runs of pieces with the same length.
The plan's size depends on the number of lengths, not on that of the pieces.
Each piece then takes the slot that its rank within its length points to.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightdesk.session import materialize

#: Pieces that are ranked together; one length can hold many of them.
RANKED_ROWS = 100_000

Run = tuple[int, int, int, int]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place every row of ``pieces``, by its ``length``, in a sequence of at most ``capacity``.

    Returns the rows with ``sequence_id`` and ``offset`` (long), which replace
    columns of those names. Sequences have no gaps, and their ids run from 0.
    Equal rows get slots of their own. A null length counts as 0; pieces of
    length 0 share the first sequences' starts. A length below 0 or above
    ``capacity`` is an error. An empty table gives an empty result.

    The rows are written once, as they are needed for the plan and again for
    the slots: leave out columns that are no longer needed.
    """
    rows = pieces.drop("sequence_id", "offset")
    kept = rows.columns
    size = F.coalesce(F.col("length").cast("long"), F.lit(0))
    rows = materialize(rows.withColumns({"__size": size, "__mark": F.xxhash64(*rows.columns)}))
    salts = rows.count() // RANKED_ROWS + 1
    rows = rows.withColumn("__salt", F.pmod("__mark", F.lit(salts)))
    counts = materialize(rows.groupBy("__size", "__salt").count())
    histogram = {r[0]: r[1] for r in counts.groupBy("__size").agg(F.sum("count")).collect()}
    runs = plan(histogram, capacity)

    before = Window.partitionBy("__size").orderBy("__salt").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select("__size", "__salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__ahead"))
    order = Window.partitionBy("__size", "__salt").orderBy("__mark")
    ranked = rows.withColumn("__rank", F.row_number().over(order) - 1).join(ahead, ["__size", "__salt"]).withColumn(
        "__rank", F.col("__rank") + F.col("__ahead"))
    out = ranked.select(*kept, "__size", "__rank")
    schema = out.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return out.mapInArrow(slots(runs, len(kept)), schema)


def plan(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Runs (length, first rank, first sequence, offset) of best-fit decreasing over counts.

    Within a run, the next piece by rank goes to the next sequence.
    """
    if any(not 0 <= length <= capacity for length in histogram):
        raise ValueError(f"a piece is longer than {capacity} or has a negative length")
    runs: list[Run] = []
    rooms: list[int] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}
    opened = 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in open_runs:
                insort(rooms, room)
            open_runs.setdefault(room, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        if not length:
            runs.append((0, 0, 0, 0))
            continue
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[at]
            else:
                room, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            # A sequence that got a piece has the least room for the next one, so each is filled in turn.
            each = room // length
            whole = min(count, left // each)
            rest = min(left - whole * each, each - 1) if whole < count else 0
            for some, start, number in ((each, first, whole), (rest, first + whole, 1)):
                if some and number:
                    for slot in range(some):
                        runs.append((length, rank, start, capacity - room + slot * length))
                        rank += number
                    left -= some * number
                    leave(room - some * length, start, number)
            used = whole + (rest > 0)
            leave(room, first + used, count - used)
    return runs


def slots(runs: list[Run], width: int) -> object:
    """The function that finds each piece's run by its length and rank."""
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = np.searchsorted(table[:, 0], np.unique(table[:, 0]))
        lengths = table[firsts, 0]
        for batch in batches:
            size, rank = (batch.column(width + i).to_numpy() for i in (0, 1))
            at = np.zeros(len(batch), np.int64)
            for length in np.unique(size):
                rows = np.flatnonzero(size == length)
                k = int(np.searchsorted(lengths, length))
                start, stop = firsts[k], firsts[k + 1] if k + 1 < len(firsts) else len(table)
                at[rows] = start + np.searchsorted(table[start:stop, 1], rank[rows], "right") - 1
            sequence = table[at, 2] + np.where(size > 0, rank - table[at, 1], 0)
            yield pa.record_batch([*batch.columns[:width], pa.array(sequence), pa.array(table[at, 3])],
                                  [*batch.schema.names[:width], "sequence_id", "offset"])

    return find


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, joined in order: (sequence_id, ids).

    ``packed`` comes from token pieces that kept their ``ids``.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(F.transform(parts, lambda p: p["ids"]), "")).alias("ids"))
