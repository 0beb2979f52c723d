"""Lengths of the documents in flat token files.

A token file is one long run of ids in which a separator id ends each document;
nothing says where documents begin. Files are read as numbered blocks. Every
block is searched for separators by itself, and documents that cross blocks are
put together by a running total over the blocks' short summaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def file_blocks(files: DataFrame, block_bytes: int, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Whole files, as read by Spark's ``binaryFile`` source, cut into numbered blocks of ids.

    ``block_bytes`` must be a multiple of the ids' width.
    """
    last = F.greatest(F.lit(0), F.ceil(F.length(content_col) / block_bytes) - 1).cast("int")
    return files.select(F.col(path_col).alias("file"), F.col(content_col).alias("__content"),
                        F.explode(F.sequence(F.lit(0), last)).alias("block")).select(
        "file", "block", F.substring("__content", F.col("block") * block_bytes + 1, F.lit(block_bytes)).alias("ids"))


def document_lengths(blocks: DataFrame, separator: int, dtype: str = "<u4", file_col: str = "file",
                     block_col: str = "block", ids_col: str = "ids") -> DataFrame:
    """One row per document: its file, ``document`` number from 0, ``start`` and ``n_tokens``.

    Positions count ids from the file's start; the separator is not counted in
    ``n_tokens``, so two separators in a row enclose an empty document. Ids
    after a file's last separator form a document with ``ended`` false. Blocks
    are ordered by number, gaps are closed, and null or empty blocks hold no
    ids; blocks repeating a number follow each other. Other columns of
    ``blocks`` are left out.
    """
    width = np.dtype(dtype).itemsize

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b or b"", dtype) for b in batch.column("ids").to_pylist()]
            ends = pa.array([np.flatnonzero(block == separator) for block in ids], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array([len(b) for b in ids], pa.int64()), ends],
                names=["file", "block", "n_ids", "ends"])

    read = blocks.select(F.col(file_col).alias("file"), F.col(block_col).cast("bigint").alias("block"),
                         F.col(ids_col).alias("ids"))
    kind = read.schema["file"].dataType.simpleString()
    found = read.mapInArrow(scan, f"file {kind}, block bigint, n_ids bigint, ends array<bigint>")
    order = Window.partitionBy("file").orderBy("block", "n_ids", "ends")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n_ids").over(before), F.lit(0))
    placed = found.withColumn("first", first).withColumn("last_end", F.col("first") + F.element_at(
        F.when(F.size("ends") > 0, F.col("ends")), -1))
    # The open document of a block starts after the last separator of the blocks before it.
    placed = placed.select(
        "file", "first", "n_ids", "ends", (F.coalesce(F.max("last_end").over(before), F.lit(-1)) + 1).alias("open"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("ended_before"),
        F.lead("n_ids").over(order).isNull().alias("is_last"))
    tail_start = F.when(F.size("ends") > 0, F.col("first") + F.element_at("ends", F.size("ends")) + 1).otherwise(F.col("open"))
    tail = F.when(F.col("is_last") & (F.col("first") + F.col("n_ids") > tail_start), F.array(F.col("n_ids")))
    marks = placed.select("file", "first", "open", "ended_before", F.size("ends").alias("n_ends"), F.col("ends"),
                          F.posexplode(F.concat("ends", F.coalesce(tail, F.array().cast("array<bigint>")))).alias("at", "end"))
    start = F.when(F.col("at") == 0, F.col("open")).otherwise(F.col("first") + F.col("ends")[F.col("at") - 1] + 1)
    return marks.select("file", (F.col("ended_before") + F.col("at")).alias("document"), start.alias("start"),
                        (F.col("first") + F.col("end") - start).alias("n_tokens"),
                        (F.col("at") < F.col("n_ends")).alias("ended"))
