"""Deterministic deduplication and entity collapsing.

All survivors are chosen by an explicit, total order: unlike ``dropDuplicates``,
the same input always keeps the same rows, whatever the partitioning.
Spark plans ``row_number() == 1`` as a partial ``WindowGroupLimit`` before the
shuffle and a final one after it. That cuts a hot key to one row per map task
before it moves, but sorts whole input partitions, however large the input's files make them.
Keys that repeat little, such as those of postings, are therefore moved to their partition first and
sorted only there. Where every row has a number of its own, :func:`drop_repeats` leaves the rows where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.operators.lookups import broadcast_if_bounded
from jobmart.sources.sinks import shared_root

# At most this many repeated hashes are sent to every task.
MAX_HASHES_SENT = 2_000_000
# Numbers are told apart by bits, of which Spark's bitmaps hold so many (4 KB); at most this many bitmaps are sent.
BITS = 32_768
MAX_BITMAPS_SENT = 1 << 15


def _first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    rn = "__rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per key (NULLs equal): the one with the smallest ``order`` value(s)."""
    cols = [order] if isinstance(order, str) else list(order)
    return _first_per_key(df.repartition(*keys), keys, [F.col(c).asc_nulls_last() for c in cols])


def drop_repeats(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """The rows of :func:`dedup_keep_first` by ``row_id``, a number that no two rows share.

    Few rows repeat a key, so only those are looked for: hashes of the keys are counted
    first, then the keys behind repeated hashes compared. The other columns are neither
    moved nor sorted, and rows stay in the order in which they are stored.
    """
    shared_root(df.sparkSession)
    hashed = df.select(row_id, *keys, F.xxhash64(*keys).alias("__hash"))
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select("__hash").checkpoint()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(row_id))
    later = hashed.join(broadcast_if_bounded(repeated, MAX_HASHES_SENT), "__hash", "left_semi").withColumn(
        "__rn", place).filter("__rn > 1").select(F.col(row_id).alias("__later")).checkpoint()
    return leave_out(df, row_id, later)


def leave_out(df: DataFrame, column: str, numbers: DataFrame) -> DataFrame:
    """``df`` without the rows whose ``column`` is one of ``numbers``, a frame of one integer column; NULLs stay.

    The numbers are sent to the rows as bitmaps. Where they lie close together, as row ids do, even
    many of them are small, and the rows are neither moved nor sorted.
    """
    shared_root(df.sparkSession)
    place = lambda c: F.pmod(F.col(c), F.lit(BITS).cast("bigint"))
    first = lambda c: F.col(c) - place(c)
    number = numbers.columns[0]
    bitmaps = numbers.groupBy(first(number).alias("__first")).agg(F.bitmap_construct_agg(place(number)).alias("__bits")).checkpoint()
    joined = df.join(broadcast_if_bounded(bitmaps, MAX_BITMAPS_SENT), first(column) == F.col("__first"), "left")
    byte = F.conv(F.hex(F.substring("__bits", (place(column) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    listed = F.getbit(byte, (place(column) % 8).cast("int")) == 1
    return joined.filter(~F.coalesce(listed, F.lit(False))).select(*[df[c] for c in df.columns])


def dedup_prefer_non_null(
    df: DataFrame, keys: Sequence[str], prefer: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """One row per key: smallest non-NULL ``prefer`` value first, NULLs only if nothing else."""
    order = [F.col(prefer).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]]
    return _first_per_key(df, keys, order)


def dedup_keep_latest(
    df: DataFrame, keys: Sequence[str], order: str | Sequence[str], tiebreak: Sequence[str] = ()
) -> DataFrame:
    """One row per key: the largest ``order`` value(s) first, NULL counting as newest."""
    cols = [order] if isinstance(order, str) else list(order)
    spec = [F.col(c).desc_nulls_first() for c in cols] + [F.col(c).desc_nulls_last() for c in tiebreak]
    return _first_per_key(df.repartition(*keys), keys, spec)


def collapse_entities(df: DataFrame, key: str, name: str, count_name: str = "job_count",
                      display_name: str = "display_name") -> DataFrame:
    """One row per canonical key: its smallest original spelling and its row count.

    A plain hash aggregate: partial aggregation on the map side makes a hot key
    (one employer holding a large share of rows) cost one row per task.
    """
    return df.groupBy(key).agg(
        F.min(name).alias(display_name), F.count(F.lit(1)).alias(count_name)
    )


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``; NULLs compare equal."""
    return df.select(*columns).distinct()
