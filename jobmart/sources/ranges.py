"""Posting tables stored in ranges of posting ids, so that a delivery rewrites few files.

A range is one partition folder. Ids follow the order in which postings were
loaded, so the postings that a delivery touches lie in few ranges and new ones
in the last. Writing with ``only_touched`` replaces the ranges that the rows
fall into and leaves the files of all others as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POSTINGS_PER_RANGE = 1_000_000
RANGE = "id_range"
# Rows that would leave more files than this in a range, beside one for each task, are gathered by range first.
FILES_PER_RANGE = 4
# A task keeps the files of so many ranges open at once; with more, it sorts the rest of its rows.
OPEN_FILES = 4


def id_range(raw_id: str) -> Column:
    """The range that a posting id falls into."""
    return F.floor(F.col(raw_id) / POSTINGS_PER_RANGE).cast("int")


def lies_in_ranges(rows: DataFrame, raw_id: str = "raw_id") -> bool:
    """Whether each task finds the rows of few ranges, as in tables that are stored in the order of the ids.

    Reads only the id. ``rows`` should come straight from files.
    """
    pieces = rows.select(F.spark_partition_id().alias("task"), id_range(raw_id).alias("range")).distinct()
    n = pieces.agg(F.count(F.lit(1)).alias("pieces"), F.count_distinct("task").alias("tasks"), F.count_distinct("range").alias("ranges")).first()
    return n["pieces"] <= n["tasks"] + FILES_PER_RANGE * n["ranges"]


@contextmanager
def _open_files(spark: SparkSession, n: int) -> Iterator[None]:
    """Lets a task write to ``n`` folders at once, so that its rows need no sort by folder."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, n)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def write_ranges(rows: DataFrame, root: str, layer: str, name: str, cluster_by: tuple[str, ...] = (),
                 only_touched: bool = False, raw_id: str = "raw_id", keep_id: bool = True, in_place: bool = False) -> DataFrame:
    """Store ``rows`` by ranges of ``raw_id``; read the table back.

    ``cluster_by`` sorts the rows of each file. ``keep_id`` tells whether the
    id itself is stored too. With ``in_place``, for rows that :func:`lies_in_ranges`, tasks write
    the rows that they read; else rows are moved to gather those of a range.
    """
    ranged = rows.withColumn(RANGE, id_range(raw_id))
    ranged = ranged if keep_id else ranged.drop(raw_id)
    ranged = ranged if in_place else ranged.hint("rebalance", RANGE)
    ranged = ranged.sortWithinPartitions(RANGE, *cluster_by) if cluster_by or not in_place else ranged
    mode = "dynamic" if only_touched else "static"
    with _open_files(rows.sparkSession, OPEN_FILES if in_place and not cluster_by else 0):
        ranged.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(RANGE).parquet(f"{root.rstrip('/')}/{layer}/{name}")
    return read_ranges(rows.sparkSession, root, layer, name)


def read_ranges(spark: SparkSession, root: str, layer: str, name: str, ranges: list[int] | None = None) -> DataFrame:
    """A stored table without its range column; ``ranges`` reads only these folders.

    The first column is the table's key: rows without it only stand for an empty range.
    """
    table = spark.read.parquet(f"{root.rstrip('/')}/{layer}/{name}")
    table = table.filter(F.col(table.columns[0]).isNotNull())
    if ranges is not None:
        table = table.filter(F.col(RANGE).isin(ranges))
    return table.drop(RANGE)
