"""An incremental merge gives the postings a rebuild from merged staging gives."""

from __future__ import annotations

from jobmart.functions.keys import surrogate_key
from jobmart.plans.raw import jobs_raw_with_line_no
from jobmart.plans.staging import stg_jobs
from jobmart.plans.warehouse import build_warehouse, stored_warehouse
from jobmart.sources import ranges


def test_a_range_can_lose_all_its_skills(spark, tmp_path):
    rows = spark.createDataFrame([("a", 5), ("b", 2_000_005)], "job_id string, raw_id long")
    ranges.write_ranges(rows, str(tmp_path), "marts", "links", keep_id=False)
    gone = spark.createDataFrame([(None, 7)], "job_id string, raw_id long")
    left = ranges.write_ranges(gone, str(tmp_path), "marts", "links", only_touched=True, keep_id=False)
    assert [tuple(r) for r in left.collect()] == [("b",)]


def test_rows_that_lie_in_ranges_are_written_where_they_are(spark, tmp_path):
    ordered = spark.range(0, 3_000_000, 500_000, numPartitions=3).withColumnRenamed("id", "raw_id")
    assert ranges.lies_in_ranges(ordered)
    # Every task holds rows of all ranges.
    many = spark.range(0, 400, numPartitions=20).selectExpr("id % 20 * 1000000 as raw_id")
    assert not ranges.lies_in_ranges(many)
    for name, rows in (("ordered", ordered), ("many", many)):
        stored = ranges.write_ranges(rows, str(tmp_path), "staging", name, in_place=True)
        assert sorted(r[0] for r in stored.collect()) == sorted(r[0] for r in rows.collect())
    # One file for each task: no rows of two tasks were brought together.
    assert len(list((tmp_path / "staging" / "ordered").rglob("*.parquet"))) == 3
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
