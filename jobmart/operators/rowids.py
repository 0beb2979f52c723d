"""Dense row ids in a given order without funnelling all rows through one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# At most this many order ranges; their count table is what gets broadcast.
MAX_RANGES = 1 << 18
# A partition whose values form more stretches of consecutive numbers than this is not numbered by value.
MAX_STRETCHES = 1000
# Row index bits of monotonically_increasing_id (the rest is the partition index).
_ROW_BITS = 33


def assign_row_ids(df: DataFrame, order_col: str, name: str = "id", max_ranges: int = MAX_RANGES,
                   in_place_if_ordered: bool = False) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order_col``, which must be a unique integer.

    By default the value range is cut into ranges (see :func:`_ids_by_ranges`),
    which works for any input but shuffles every column once.

    With ``in_place_if_ordered``, values that follow one another without gaps, in
    whatever order the rows are stored (the usual line numbers of an export), give the ids by
    subtraction alone. Else, when the input partitions hold disjoint
    slices of ``order_col``, each in ascending order (an export written in line order), rows are
    numbered in place instead: their place in the partition plus the offset from a broadcast
    table, with no shuffle and no sort, so a task's memory does not grow
    with the size of the input's files. One pass over ``order_col`` decides.
    Use it only for input read straight from files or a checkpoint: the
    numbering pairs two evaluations of the input by partition index, which
    only a fixed partitioning guarantees (adaptive execution may coalesce a
    shuffle's partitions differently in two queries).
    """
    if not in_place_if_ordered:
        return _ids_by_ranges(df, order_col, name, max_ranges)
    first = _first_of_consecutive(df, order_col)
    if first is not None:
        return df.withColumn(name, (F.col(order_col) - F.lit(first - 1)).cast("bigint"))
    by_partition = _partition_offsets(df, order_col)
    disjoint = by_partition.agg(
        F.coalesce(F.bool_and(F.col("__ordered") & F.coalesce(F.col("__prev_hi") < F.col("__lo"), F.lit(True))), F.lit(True))
    ).first()[0]
    if disjoint:
        return _ids_in_place(df, name, by_partition)
    return _ids_by_ranges(df, order_col, name, max_ranges)


def _first_of_consecutive(df: DataFrame, order_col: str) -> int | None:
    """The smallest value if every number from it to the largest occurs exactly once, else ``None``.

    Each partition reports its stretches of consecutive values: one for each file it reads, as a rule.
    """
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[int | None]] = []
        scattered = False
        for batch in batches:
            column = batch.column(0)
            scattered = scattered or column.null_count > 0
            if scattered or not len(column):
                continue
            values = column.to_numpy()
            cuts = np.flatnonzero(np.diff(values) != 1)
            scattered = len(found) + len(cuts) > MAX_STRETCHES
            if not scattered:
                for low, high in zip(values[np.append(0, cuts + 1)].tolist(), values[np.append(cuts, -1)].tolist()):
                    if found and found[-1][1] == low - 1:
                        found[-1][1] = high
                    else:
                        found.append([low, high])
        kept = [[None, None]] if scattered else found
        yield pa.RecordBatch.from_arrays([pa.array([s[k] for s in kept], pa.int64()) for k in (0, 1)], names=["lo", "hi"])

    ordered = Window.orderBy("lo")
    joined = df.select(F.col(order_col).cast("bigint")).mapInArrow(stretches, "lo bigint, hi bigint").select(
        "lo", F.coalesce(F.lag("hi").over(ordered) + 1 == F.col("lo"), F.row_number().over(ordered) == 1).alias("joined"))
    found = joined.agg(F.min("lo").alias("lo"), F.bool_and(F.col("joined") & F.col("lo").isNotNull()).alias("whole")).first()
    return found["lo"] if found["whole"] else None


def _partition_offsets(df: DataFrame, order_col: str) -> DataFrame:
    """Per input partition: its smallest and largest order value, whether its rows ascend, and its offset.

    One row per input partition, so the table is bounded by the partition count.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = last = None
        n, ordered = 0, True
        for batch in batches:
            values = batch.column(0)
            if not len(values):
                continue
            first = values[0].as_py()
            ascends = values.null_count == 0 and pc.all(pc.less(values[:-1], values[1:]), min_count=0).as_py()
            ordered = ordered and ascends and (last is None or last < first)
            low, last, n = first if n == 0 else low, values[-1].as_py(), n + len(values)
        if n:
            yield pa.RecordBatch.from_pydict({
                "__part": pa.array([TaskContext.get().partitionId()], pa.int32()), "__lo": pa.array([low], pa.int64()),
                "__hi": pa.array([last], pa.int64()), "__n": pa.array([n], pa.int64()), "__ordered": pa.array([ordered])})

    stats = df.select(F.col(order_col).cast("bigint")).mapInArrow(
        measure, "__part int, __lo bigint, __hi bigint, __n bigint, __ordered boolean")
    ordered = Window.orderBy("__lo")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return stats.select(
        "__part", "__lo", "__ordered",
        F.lag("__hi").over(ordered).alias("__prev_hi"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).cast("bigint").alias("__offset"),
    )


def _ids_in_place(df: DataFrame, name: str, by_partition: DataFrame) -> DataFrame:
    """Number rows by their place in their input partition; add the partition's offset."""
    offsets = by_partition.select("__part", "__offset")
    local = df.select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    row_in_part = F.col("__mid") - F.shiftleft(F.col("__part").cast("bigint"), _ROW_BITS)
    out = local.join(F.broadcast(offsets), "__part").withColumn(
        name, (F.col("__offset") + row_in_part + F.lit(1)).cast("bigint")
    )
    return out.drop("__part", "__mid", "__offset")


def _ids_by_ranges(df: DataFrame, order_col: str, name: str, max_ranges: int) -> DataFrame:
    """Number rows by equal-width ranges of ``order_col`` (any input partitioning).

    Because ``order_col`` is unique, a range of width ``w`` holds at most
    ``w`` rows, so both the per-range numbering (a window partitioned by
    range) and the table of range offsets (at most ``max_ranges`` rows,
    broadcast) have a proven size bound. One small action reads the bounds.
    """
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.withColumn(name, F.lit(None).cast("bigint"))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, -(-(hi - lo + 1) // max_ranges))
    rng = "__range"
    ranged = df.withColumn(rng, F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("bigint"))
    counts = ranged.groupBy(rng).agg(F.count(F.lit(1)).alias("__n"))
    # A single-partition running sum over at most max_ranges rows.
    offsets = counts.select(
        rng,
        (F.sum("__n").over(Window.orderBy(rng).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).select(rng, F.coalesce("__offset", F.lit(0)).cast("bigint").alias("__offset"))
    within = F.row_number().over(Window.partitionBy(rng).orderBy(order_col))
    numbered = ranged.withColumn("__pos", within)
    out = numbered.join(F.broadcast(offsets), rng).withColumn(
        name, (F.col("__offset") + F.col("__pos")).cast("bigint")
    )
    return out.drop(rng, "__pos", "__offset")
