"""Delivery streams: a run stopped after part of the files and restarted gives the batch answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from jobmart.sources.files import read_table
from jobmart.streaming import rescrape_stream as rs
from tests.oracle import canon, duckdb_rows
from jobmart.streaming.stream_sql import STREAM_DAILY_POSTING_COUNTS_SQL, STREAM_RESCRAPE_LATEST_SQL

PARTS = 4


@pytest.fixture(scope="module")
def delivery_files(spark, sf001, tmp_path_factory):
    """The delivery split into files by line range, as it would arrive."""
    src = tmp_path_factory.mktemp("delivery")
    df = read_table(spark, sf001, "job_rescrape")
    lo, hi = df.agg(F.min("line_no"), F.max("line_no")).first()
    width = (hi - lo) // PARTS + 1
    for i in range(PARTS):
        part = df.filter((F.col("line_no") >= lo + i * width) & (F.col("line_no") < lo + (i + 1) * width))
        part.coalesce(1).write.parquet(str(src / f"part{i}"))
    return src


def _stage(spark, src, upto):
    """A source folder holding the first ``upto`` files (a growing landing zone)."""
    return f"{src}/part[0-{upto - 1}]/*.parquet", str(src)


def _run(spark, src, upto, start, out, ckpt):
    path, base = _stage(spark, src, upto)
    q = start(rs.read_delivery_stream(spark, path, base_path=base, files_per_trigger=1), out, ckpt)
    rs.drain(q)


def test_latest_versions_resume(spark, sf001, delivery_files, tmp_path):
    out, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    _run(spark, delivery_files, 2, rs.start_latest_versions, out, ckpt)
    _run(spark, delivery_files, PARTS, rs.start_latest_versions, out, ckpt)
    got = canon(tuple(r) for r in rs.read_latest_versions(spark, out).collect())
    assert got == canon(duckdb_rows(STREAM_RESCRAPE_LATEST_SQL, sf001))


def test_daily_counts_resume(spark, sf001, delivery_files, tmp_path):
    out, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    _run(spark, delivery_files, 1, rs.start_daily_counts, out, ckpt)
    _run(spark, delivery_files, 3, rs.start_daily_counts, out, ckpt)
    _run(spark, delivery_files, PARTS, rs.start_daily_counts, out, ckpt)
    got = canon(tuple(r) for r in rs.read_daily_counts(spark, out).collect())
    assert got == canon(duckdb_rows(STREAM_DAILY_POSTING_COUNTS_SQL, sf001))


def test_compacted_log_reads_the_same(spark, sf001, delivery_files, tmp_path):
    out, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    _run(spark, delivery_files, 2, rs.start_latest_versions, out, ckpt)
    snap = str(tmp_path / "snapshot-1")
    rs.compact_updates(spark, out, rs.LATEST_KEYS, snap)
    _run(spark, delivery_files, PARTS, rs.start_latest_versions, out, ckpt)
    with_snapshot = canon(tuple(r) for r in rs.read_latest_versions(spark, out, snap).collect())
    assert with_snapshot == canon(tuple(r) for r in rs.read_latest_versions(spark, out).collect())
    assert with_snapshot == canon(duckdb_rows(STREAM_RESCRAPE_LATEST_SQL, sf001))


def test_small_files_share_a_batch(spark, tmp_path):
    """Batches follow the size of the delivery, not its number of files."""
    from jobmart import jobs

    line = spark.createDataFrame([(1,)], "line_no long").select(
        *[F.lit("2023-01-05 00:00:00" if f.name == "job_posted_date" else "x").cast(f.dataType).alias(f.name)
          if f.name not in ("line_no", "delivered_at") else
          (F.col("line_no") if f.name == "line_no" else F.lit("2023-03-01 00:00:00").cast("timestamp_ntz").alias("delivered_at"))
          for f in rs.DELIVERY_SCHEMA])
    for n in range(4):
        line.withColumn("line_no", F.lit(n).cast("bigint")).coalesce(1).write.parquet(str(tmp_path / "in" / f"job_rescrape{n}.parquet"))
    out = jobs.stream_rescrape_latest(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [(r["line_no"], r["n_versions"]) for r in out.collect()] == [(3, 4)]
    assert len(list((tmp_path / "out" / "log").glob("batch_id=*"))) == 1
