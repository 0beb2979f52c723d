"""Small reports against rows written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from jobmart.operators.profiling import sample_head, value_counts
from jobmart.plans import analytics

POSTINGS = [
    # id, title family, works from home, yearly salary, job board, location, posted
    (4, "Data Engineer", True, 100.0, "via A", "l1", dt.datetime(2023, 1, 5)),
    (2, "Data Engineer", False, None, "via A", "l2", dt.datetime(2023, 1, 31, 23, 59)),
    (3, "Data Engineer", None, 200.0, None, "l1", dt.datetime(2023, 2, 1)),
    (1, "Data Analyst", False, None, "via B", None, dt.datetime(2023, 1, 5)),
]


@pytest.fixture(scope="module")
def postings(spark):
    return spark.createDataFrame(POSTINGS, "raw_id long, job_title_short string, job_work_from_home boolean, "
                                           "salary_year_avg double, job_via string, location_id string, job_posted_date timestamp")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_sample_holds_the_first_rows_in_order(postings):
    assert [r.raw_id for r in sample_head(postings, "raw_id", 3).collect()] == [1, 2, 3]
    assert [r.raw_id for r in sample_head(postings, ["job_title_short", "raw_id"], 2).collect()] == [1, 2]
    assert sample_head(postings, "raw_id", 9).count() == 4


def test_value_counts_leave_nulls_out(postings):
    assert rows(value_counts(postings, "job_work_from_home")) == {(True, 1), (False, 2)}


def test_salary_by_title(postings):
    assert rows(analytics.salary_by_title(postings)) == {
        ("Data Engineer", 3, 2, 150.0, 100.0, 200.0), ("Data Analyst", 1, 0, None, None, None)}


def test_remote_share_by_title(postings):
    assert rows(analytics.remote_share_by_title(postings)) == {("Data Engineer", 3, 1, 1 / 3), ("Data Analyst", 1, 0, 0.0)}


def test_job_board_share(postings):
    assert rows(analytics.job_board_share(postings)) == {("via A", 2, 0.5, 1), ("via B", 1, 0.25, 2), (None, 1, 0.25, 3)}


def test_postings_per_country_month(spark, postings):
    places = spark.createDataFrame([("l1", "x", "Chile"), ("l2", "y", "Chile")], "location_id string, job_location string, job_country string")
    found = {(r.country, str(r.month)[:10], r.n_postings, r.avg_salary_year) for r in
             analytics.postings_per_country_month(postings, places).collect()}
    assert found == {("Chile", "2023-01-01", 2, 100.0), ("Chile", "2023-02-01", 1, 200.0), (None, "2023-01-01", 1, None)}


def test_company_postings_by_month(spark, postings):
    companies = spark.createDataFrame([("l1", "acme"), ("l2", "bolt")], "company_id string, company_name string")
    fact = postings.withColumnRenamed("location_id", "company_id").filter("company_id is not null")
    found = {(r.company_id, r.company_name, str(r.month)[:10], r.n_postings) for r in
             analytics.company_postings_by_month(fact, companies).collect()}
    assert found == {("l1", "acme", "2023-01-01", 1), ("l1", "acme", "2023-02-01", 1), ("l2", "bolt", "2023-01-01", 1)}
