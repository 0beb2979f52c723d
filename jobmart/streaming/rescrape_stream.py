"""Structured Streaming ingestion of a delivery that arrives as Parquet files.

Three streams over the same source:

* :func:`stream_to_raw` appends every arriving line, nulled and repaired,
  to a raw table (file sink: exactly once through its commit log).
* :func:`start_latest_versions` keeps, per posting key, the latest delivered
  version and the number of versions, in Spark's state store.
* :func:`start_daily_counts` keeps, per distinct line, its earliest delivery,
  and serves counts per posted day and title family.

Late lines are always applied: no watermark drops state, which is bounded by
the number of distinct keys (or lines), not by time. Stateful streams write
each micro-batch's updated rows under ``batch_id=N`` with an overwrite of that
folder only, so a replayed batch after a failure rewrites the same folder and
nothing is counted twice; readers take, per key, the row of the latest batch.
Every stream keeps its progress in a checkpoint folder, so a restart resumes
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jobmart.functions.grammar import is_valid_timestamp_text
from jobmart.operators.dedup import dedup_keep_latest
from jobmart.operators.nested import repair_literal_columns
from jobmart.plans.raw import nulled_export
from jobmart.schemas import EXPORT_TEXT_COLUMNS, LITERAL_COLUMNS, POSTING_KEY

DELIVERY_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("delivered_at", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in EXPORT_TEXT_COLUMNS]
)


def read_delivery_stream(spark: SparkSession, path: str, base_path: str | None = None,
                         files_per_trigger: int | None = None, bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivery lines from Parquet files at ``path`` (a folder or a glob).

    A micro-batch takes at most ``files_per_trigger`` files or about ``bytes_per_trigger`` bytes.
    """
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(path)


def _nulled(lines: DataFrame) -> DataFrame:
    return nulled_export(lines, keep=("line_no", "delivered_at"))


# --- append: raw rows -----------------------------------------------------------------

RAW_STREAM_COLUMNS = ("line_no", *EXPORT_TEXT_COLUMNS, "ingestion_date")


def raw_rows(lines: DataFrame) -> DataFrame:
    """Delivery lines as raw rows: nulled, repaired, stamped with their delivery time."""
    repaired = repair_literal_columns(_nulled(lines), LITERAL_COLUMNS)
    return repaired.withColumn("ingestion_date", F.col("delivered_at")).select(*RAW_STREAM_COLUMNS)


def stream_to_raw(lines: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append arriving lines to the raw table at ``table_path`` until the source is drained."""
    return (
        raw_rows(lines).writeStream.format("parquet").outputMode("append")
        .option("path", table_path).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


# --- update: latest version per posting key -----------------------------------------------

def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def start_latest_versions(lines: DataFrame, log_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the latest version (delivered_at, then line_no) and version count per posting key."""
    titled = _nulled(lines).filter(F.col("job_title").isNotNull())
    version = F.struct(F.col("delivered_at"), F.col("line_no"), *[F.col(c) for c in EXPORT_TEXT_COLUMNS])
    state = titled.groupBy(*[F.col(c).alias(f"k_{c}") for c in POSTING_KEY]).agg(
        F.max(version).alias("latest"), F.count(F.lit(1)).alias("n_versions")
    )
    return (
        state.writeStream.outputMode("update").foreachBatch(_write_batch(log_path))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


# --- reading and compacting update logs ---------------------------------------------------
#
# Every row a stateful stream writes carries the key's complete state so far,
# so the newest row per key is the current value. A snapshot keeps only those
# newest rows; readers combine it with the batches written after it.

def current_updates(spark: SparkSession, log_path: str, keys: list[str],
                    snapshot_path: str | None = None) -> DataFrame:
    """The newest row per key of an update log, optionally starting from a snapshot."""
    log = spark.read.parquet(log_path)
    if snapshot_path is not None:
        snapshot = spark.read.parquet(snapshot_path)
        upto = snapshot.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            # batch_id is the log's partition column, so older folders are not even listed.
            log = log.filter(F.col("batch_id") > F.lit(upto)).unionByName(snapshot)
    return dedup_keep_latest(log, keys, "batch_id")


def compact_updates(spark: SparkSession, log_path: str, keys: list[str], snapshot_path: str,
                    previous_snapshot: str | None = None) -> None:
    """Write the newest row per key (with its batch id) to a new snapshot folder."""
    current_updates(spark, log_path, keys, previous_snapshot).write.parquet(snapshot_path)


LATEST_KEYS = [f"k_{c}" for c in POSTING_KEY]
LINE_KEYS = list(EXPORT_TEXT_COLUMNS)


def read_latest_versions(spark: SparkSession, log_path: str, snapshot_path: str | None = None) -> DataFrame:
    """Current result of :func:`start_latest_versions`: one row per posting key."""
    newest = current_updates(spark, log_path, LATEST_KEYS, snapshot_path)
    return newest.select(
        "latest.line_no", "latest.delivered_at", *[f"latest.{c}" for c in EXPORT_TEXT_COLUMNS],
        F.col("n_versions").cast("bigint").alias("n_versions"),
    )


# --- update: earliest delivery per distinct line, counted per day and family ----------------

LATE_AFTER = "INTERVAL 30 DAYS"


def start_daily_counts(lines: DataFrame, log_path: str, checkpoint: str) -> StreamingQuery:
    """Keep, per distinct titled line with a valid posted date, its earliest delivery."""
    nulled = _nulled(lines)
    valid = nulled.filter(
        F.col("job_title").isNotNull() & F.col("job_posted_date").isNotNull()
        & is_valid_timestamp_text("job_posted_date")
    )
    state = valid.groupBy(*EXPORT_TEXT_COLUMNS).agg(F.min("delivered_at").alias("first_delivered_at"))
    return (
        state.writeStream.outputMode("update").foreachBatch(_write_batch(log_path))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def read_daily_counts(spark: SparkSession, log_path: str, snapshot_path: str | None = None) -> DataFrame:
    """Current counts per posted day and title family from :func:`start_daily_counts`."""
    lines = current_updates(spark, log_path, LINE_KEYS, snapshot_path)
    posted = F.col("job_posted_date").cast("timestamp_ntz")
    late = F.col("first_delivered_at") > posted + F.expr(LATE_AFTER)
    return lines.groupBy(F.to_date(posted).alias("posted_day"), "job_title_short").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_postings"), F.count_if(late).cast("bigint").alias("n_late")
    )


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
