"""Operator behaviours: conforming columns, failing casts, dedup order, subset checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jobmart.operators.columns import cast_booleans, cast_doubles, cast_timestamps, conform_columns
from jobmart.operators.dedup import dedup_keep_first, dedup_keep_latest, dedup_prefer_non_null
from jobmart.operators.nested import explode_array, explode_map, filter_contains_all
from jobmart.plans.star import skills_subset_check
from jobmart.sources.sinks import publish_view, read_layer


def test_conform_columns_orders_drops_and_adds(spark):
    df = spark.createDataFrame([("t", "x", "c")], "job_title string, extra string, company_name string")
    out = conform_columns(df, ["company_name", "job_via", "job_title"])
    assert out.columns == ["company_name", "job_via", "job_title"]
    assert out.first() == ("c", None, "t")


@pytest.mark.parametrize("op,text", [(cast_booleans, "maybe"), (cast_timestamps, "2023-02-30"),
                                     (cast_doubles, "1,000")])
def test_bad_text_fails_the_cast(spark, op, text):
    df = spark.createDataFrame([(text,)], "v string")
    with pytest.raises(PySparkException):
        op(df, ["v"]).collect()


def test_guarded_cast_skips_filtered_rows(spark):
    df = spark.createDataFrame([("t", "2023-01-01"), (None, "False")], "job_title string, d string")
    out = cast_timestamps(df.filter(F.col("job_title").isNotNull()), ["d"], guard=F.col("job_title").isNotNull())
    assert out.filter(F.col("d").isNotNull()).count() == 1


def test_dedup_orders(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, "k", "b", t1), (2, "k", None, t2), (3, "k", "a", t1), (4, None, "z", t1), (5, None, "y", t2)]
    df = spark.createDataFrame(rows, "id long, key string, country string, loaded timestamp_ntz")
    assert sorted(r["id"] for r in dedup_keep_first(df, ["key"], "id").collect()) == [1, 4]
    assert sorted(r["id"] for r in dedup_keep_latest(df, ["key"], "loaded", tiebreak=["id"]).collect()) == [2, 5]
    kept = {r["key"]: r["country"] for r in dedup_prefer_non_null(df, ["key"], "country", ["id"]).collect()}
    assert kept == {"k": "a", None: "y"}


def test_explodes_are_inner_and_keep_repeats(spark):
    df = spark.createDataFrame(
        [(1, {"p": [" a ", "a", None]}), (2, {}), (3, None), (4, {"q": []})],
        "raw_id long, m map<string,array<string>>",
    )
    out = explode_array(explode_map(df, "m", "cat", "arr"), "arr", "skill").collect()
    assert sorted((r["raw_id"], r["cat"], r["skill"]) for r in out if r["skill"]) == [(1, "p", "a"), (1, "p", "a")]
    assert len(out) == 3


def test_contains_all_and_subset_check(spark):
    df = spark.createDataFrame(
        [(1, ["python", "sql", "python"], {"programming": ["python"]}),
         (2, ["Python", "sql"], {"programming": ["sql"]}),
         (3, ["linux", "go"], None),
         (4, None, {})],
        "raw_id long, job_skills array<string>, job_type_skills map<string,array<string>>",
    )
    assert [r["raw_id"] for r in filter_contains_all(df, "job_skills", ["python", "sql"]).collect()] == [1]
    got = sorted((r["raw_id"], r["skill"]) for r in skills_subset_check(df).collect())
    assert got == [(1, "sql"), (2, "Python"), (3, "go"), (3, "linux")]


def test_views_and_layers(spark):
    df = spark.createDataFrame([(1,)], "x long")
    publish_view(df, "staging", "probe")
    assert read_layer(spark, "staging", "probe").count() == 1
