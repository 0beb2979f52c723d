"""Dense row ids in order, checked against a direct ranking."""

from __future__ import annotations

import random

from jobmart.operators.dedup import dedup_keep_first, drop_repeats, leave_out
from jobmart.operators.rowids import _ids_by_ranges, assign_row_ids


def _keys():
    rng = random.Random(7)
    return rng.sample(range(-10_000, 1_000_000), 3_000)


def _want(keys):
    return {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_ids_follow_order_across_ranges(spark):
    keys = _keys()
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "line_no long, v string").repartition(7)
    out = _ids_by_ranges(df, "line_no", "id", max_ranges=16).collect()
    assert {r["line_no"]: r["id"] for r in out} == _want(keys)


def test_overlapping_partitions_fall_back(spark):
    keys = _keys()
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "line_no long, v string").repartition(5)
    out = assign_row_ids(df, "line_no", "id", in_place_if_ordered=True).collect()
    assert {r["line_no"]: r["id"] for r in out} == _want(keys)


def test_partitions_in_order_are_numbered_in_place(spark):
    keys = _keys()
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "line_no long, v string")
    ordered = df.repartitionByRange(6, "line_no")
    shuffled_inside = ordered.sortWithinPartitions("v")
    out = assign_row_ids(shuffled_inside, "line_no", "id", in_place_if_ordered=True).collect()
    assert {r["line_no"]: r["id"] for r in out} == _want(keys)


def test_single_row_and_empty(spark):
    one = spark.createDataFrame([(42,)], "line_no long")
    assert [r["id"] for r in assign_row_ids(one, "line_no").collect()] == [1]
    assert [r["id"] for r in assign_row_ids(one, "line_no", in_place_if_ordered=True).collect()] == [1]
    empty = spark.createDataFrame([], "line_no long")
    assert assign_row_ids(empty, "line_no").count() == 0


def test_ids_in_place_need_no_sort(spark, tmp_path):
    """A task's memory must not depend on how many rows one file holds."""
    spark.range(1, 1000, 3, 1).withColumnRenamed("id", "line_no").write.parquet(str(tmp_path / "lines"))
    out = assign_row_ids(spark.read.parquet(str(tmp_path / "lines")), "line_no", "id", in_place_if_ordered=True)
    assert {r["line_no"]: r["id"] for r in out.collect()} == _want(range(1, 1000, 3))
    scanned = out._jdf.queryExecution().sparkPlan().toString().split("BroadcastExchange")[0].split("MapInArrow")[0]
    assert "Sort" not in scanned


def test_duplicates_are_sorted_after_the_shuffle_only(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "b")], "id long, k string")
    first = dedup_keep_first(rows, ["k"], "id")
    assert sorted(r["id"] for r in first.collect()) == [1, 3, 5]
    before_shuffle = first._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].split("Exchange")[-1]
    assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle


def test_files_read_out_of_order_are_numbered_without_a_shuffle(spark, tmp_path):
    """Small files share a task by size, not by line, and must not cause a sort of all lines."""
    for low, high in ((501, 1001), (1, 101), (101, 501)):
        spark.range(low, high, 1, 1).withColumnRenamed("id", "line_no").write.mode("append").parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines")).coalesce(1)
    out = assign_row_ids(lines.filter("line_no > 50"), "line_no", "id", in_place_if_ordered=True)
    assert {r["line_no"]: r["id"] for r in out.collect()} == _want(range(51, 1001))
    plan = out._jdf.queryExecution().sparkPlan().toString()
    assert "Window" not in plan and "Join" not in plan


def test_repeated_or_missing_values_are_not_taken_for_consecutive(spark):
    rows = spark.createDataFrame([(v,) for v in (1, 2, 2, 4)], "line_no long").coalesce(1)
    out = assign_row_ids(rows, "line_no", "id", in_place_if_ordered=True)
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 3, 4]


def test_repeats_are_dropped_without_moving_whole_rows(spark):
    rows = spark.createDataFrame(
        [(5, "a", None, "v"), (2, "a", None, "w"), (3, None, "a", "x"), (4, None, None, "y"), (9, None, None, "z")],
        "id long, k string, l string, v string")
    kept = drop_repeats(rows, ["k", "l"], "id")
    assert sorted((r["id"], r["v"]) for r in kept.collect()) == [(2, "w"), (3, "x"), (4, "y")]
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "Window" not in plan and "Sort" not in plan


def test_numbers_are_left_out_without_moving_rows(spark):
    ids = [None, -40_000, -1, 0, 7, 8, 32_767, 32_768, 5_000_000_000]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "id long, v string")
    gone = spark.createDataFrame([(i,) for i in (-40_000, 7, 7, 32_767, 5_000_000_000, 6)], "n long")
    kept = leave_out(rows, "id", gone)
    assert {r["v"] for r in kept.collect()} == {"None", "-1", "0", "8", "32768"}
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "Sort" not in plan
