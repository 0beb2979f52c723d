"""A raw load that commits source files in a few waves and resumes after a stop.

Layout under the target folder:

* ``data/attempt=<uuid>/file=<n>/`` -- the rows of one source file; one Spark
  job writes all files of a wave;
* ``_manifest/`` -- one entry per committed source file naming the data folder
  that holds it, one small Parquet file per wave.

A source file counts as loaded only once its manifest entry exists, and the
entries of a wave are written together after its data. A stop between the two leaves data
folders that no manifest entry names; they are never read, and the restart
writes the files again into a new attempt folder. The number of waves is fixed, so
the number of Spark jobs does not grow with the number of files, and a stop costs at
most one wave. Readers open exactly the
folders listed in the manifest, so the table never shows part of a file.
Nothing is deleted.

Row ids follow ``line_no`` over the whole export (not per file), so the
finished table equals a one-shot load with the same load time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from jobmart.operators.nested import repair_literal_columns
from jobmart.operators.rowids import assign_row_ids
from jobmart.operators.columns import stamp_ingestion
from jobmart.plans.raw import nulled_export
from jobmart.schemas import LITERAL_COLUMNS, RAW_COLUMNS

WAVES = 8

MANIFEST_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("data_path", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def committed_files(spark: SparkSession, target: str) -> DataFrame:
    """The manifest: one row per committed source file (empty before the first commit)."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{target}/_manifest")
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def _ensure_manifest(spark: SparkSession, target: str) -> None:
    """Create the (empty) manifest table if it does not exist yet; appending nothing is harmless."""
    spark.createDataFrame([], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/_manifest")


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The loaded table: the rows of every committed source file, nothing else."""
    paths = [r["data_path"] for r in committed_files(spark, target).select("data_path").distinct().collect()]
    if not paths:
        empty = T.StructType([T.StructField(c, T.LongType() if c == "id" else
                                            T.TimestampNTZType() if c == "ingestion_date" else T.StringType())
                              for c in RAW_COLUMNS])
        return spark.createDataFrame([], empty)
    return spark.read.parquet(*paths).select(*RAW_COLUMNS)


def _folder_name(source_file: str) -> str:
    return hashlib.sha1(source_file.encode("utf-8")).hexdigest()[:16]


def resume_raw_load(export: DataFrame, target: str, at: dt.datetime | str,
                    max_files: int | None = None) -> DataFrame:
    """Load ``export`` into ``target`` in waves of files, skipping files already committed.

    ``at`` must be the same on every restart. ``max_files`` bounds how many
    files this call commits (the rest wait for the next call), which is how a
    long load is split into sessions. Returns the loaded table.
    """
    spark = export.sparkSession
    _ensure_manifest(spark, target)
    done = {r["source_file"] for r in committed_files(spark, target).select("source_file").collect()}
    # The file list is metadata (one name per source file), not data.
    files = [r["source_file"] for r in export.select("source_file").distinct().orderBy("source_file").collect()]
    pending = [f for f in files if f not in done]
    if max_files is not None:
        pending = pending[:max_files]
    if not pending:
        return read_loaded(spark, target)

    # Global ids in line order, computed once for this session over two columns
    # and stored, so every file's job joins against the same numbering.
    ids_path = f"{target}/_ids/session={uuid.uuid4().hex[:12]}"
    assign_row_ids(export.select("line_no", "source_file"), "line_no", "id", in_place_if_ordered=True).write.parquet(ids_path)
    ids = spark.read.parquet(ids_path)

    size = -(-len(pending) // WAVES)
    for wave in (pending[at:at + size] for at in range(0, len(pending), size)):
        chosen = spark.createDataFrame([(f, _folder_name(f)) for f in wave], "source_file string, file string")
        lines = export.join(F.broadcast(chosen.select("source_file")), "source_file", "left_semi")
        numbered = nulled_export(lines).join(ids.join(F.broadcast(chosen), "source_file").drop("source_file"), "line_no")
        raw = stamp_ingestion(repair_literal_columns(numbered, LITERAL_COLUMNS), at).select(*RAW_COLUMNS, "file")
        attempt = f"{target}/data/attempt={uuid.uuid4().hex[:12]}"
        raw.hint("rebalance", "file").write.partitionBy("file").parquet(attempt)
        now = dt.datetime.now().replace(microsecond=0)
        entries = [(f, f"{attempt}/file={_folder_name(f)}", now) for f in wave]
        spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/_manifest")
    return read_loaded(spark, target)
