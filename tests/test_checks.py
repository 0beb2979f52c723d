"""Data checks and the star tables on hand-made rows, against expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from jobmart.operators.quality import (
    Check, check_accepted_values, check_not_null, check_relationships, check_unique, orphan_keys, quality_report,
)
from jobmart.plans.star import star_dim_date, star_dim_job_attributes, star_dim_location, star_fact_job_postings


@pytest.fixture(scope="module")
def children(spark):
    return spark.createDataFrame([(1, "a"), (2, "a"), (3, "x"), (4, "x"), (5, None), (6, "b")], "id int, k string")


@pytest.fixture(scope="module")
def parents(spark):
    return spark.createDataFrame([("a",), ("b",), (None,)], "k string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_check_reports_exact_rows(children, parents):
    assert rows(check_unique(children, "k")) == [("a", 2), ("x", 2)]
    assert rows(check_not_null(children, "k")) == [(5, None)]
    assert rows(check_accepted_values(children, "k", parents, "k")) == [("x", 2)]
    assert rows(check_relationships(children, "k", parents, "k")) == [(3, "x"), (4, "x")]
    assert rows(orphan_keys(children, "k", parents, "k")) == [("x", 2)]


def test_report_counts_values_and_child_rows(spark, children, parents):
    accepted = spark.createDataFrame([("k", "a")], "column_name string, value string")
    checks = [Check("unique", "c", "k"), Check("not_null", "c", "k"), Check("accepted_values", "c", "k"),
              Check("relationships", "c", "k", parent="p", field="k"),
              Check("relationships", "p", "k", parent="c", field="k")]
    report = quality_report({"c": children, "p": parents}, checks, accepted)
    assert sorted((r.test, r.relation, r.failures, r.passed) for r in report.collect()) == [
        ("accepted_values", "c", 2, False), ("not_null", "c", 1, False), ("relationships", "c", 2, False),
        ("relationships", "p", 0, True), ("unique", "c", 2, False)]


def test_star_fact_carries_flags_without_joining_postings(spark):
    fact = spark.createDataFrame(
        [("j1", 1, "c", "l", "t", dt.datetime(2023, 1, 1, 23, 30), 1000.0, None, True, False, False),
         ("j2", 2, None, None, None, None, None, 20.0, None, False, False)],
        "job_id string, raw_id long, company_id string, location_id string, job_type_id string, "
        "job_posted_date timestamp, salary_year_avg double, salary_hour_avg double, "
        "job_work_from_home boolean, job_no_degree_mention boolean, job_health_insurance boolean")
    attributes = star_dim_job_attributes(fact)
    [key] = [r.job_attributes_id for r in attributes.collect() if r.work_from_home]
    star = star_fact_job_postings(fact, attributes)
    assert rows(star) == [("j1", 1, "c", "l", "t", key, dt.date(2023, 1, 1), 1000.0, None, 1),
                          ("j2", 2, None, None, None, None, None, None, 20.0, 1)]
    assert rows(star_dim_date(fact)) == [(dt.date(2023, 1, 1), 2023, 1, 1, 52)]


def test_star_locations(spark):
    locations = spark.createDataFrame([("Austin, TX", "United States"), ("Anywhere", None)],
                                      "job_location string, job_country_clean string")
    found = star_dim_location(locations).drop("location_id")
    assert rows(found) == [("Anywhere", None, None, True), ("Austin, TX", "Austin", "United States", False)]
