"""Scans of exports and warehouse inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True,
                  line_no: str = "line_no") -> DataFrame:
    """Read headed CSV files with every column as text, plus a file-order ``line_no``.

    Doubled quotes escape quotes and quoted fields may span lines
    (``multi_line``; this makes each file one task, so callers with
    single-line files can turn it off). Short rows are padded with NULL rather
    than rejected. Columns bind by header name.

    ``line_no`` numbers records 1, 2, ... in file order: files by path, then
    input splits by start offset, then rows within a split. Each split's rows
    are consecutive in ``monotonically_increasing_id``, so one small
    aggregate per split (bounded by the number of input splits) gives the
    offsets; no window ever sees all rows.
    """
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("inferSchema", False)
        .csv(path)
    )
    text_cols = list(df.columns)
    tagged = df.select(
        *text_cols,
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    blocks = tagged.groupBy("__file", "__block").agg(
        F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    offsets = blocks.select(
        "__file", "__block", "__first",
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy("__file", "__block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    out = tagged.join(F.broadcast(offsets), ["__file", "__block"]).select(
        (F.col("__offset") + F.col("__mid") - F.col("__first") + 1).cast("bigint").alias(line_no),
        *text_cols,
    )
    return out


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read headed CSV files inferring column types, for profiling."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", True)
        .csv(path)
    )
