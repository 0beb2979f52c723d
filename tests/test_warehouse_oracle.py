"""Warehouse models against DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from jobmart import jobs
from jobmart.plans import warehouse_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    ("companies_deduped", sql.COMPANIES_DEDUPED_SQL),
    ("locations_deduped", sql.LOCATIONS_DEDUPED_SQL),
    ("dim_companies", sql.DIM_COMPANIES_SQL),
    ("dim_locations", sql.DIM_LOCATIONS_SQL),
    ("dim_job_types", sql.DIM_JOB_TYPES_SQL),
    ("fact_jobs", sql.FACT_JOBS_SQL),
    ("export_head", sql.EXPORT_HEAD_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query):
    assert_same_rows(getattr(jobs, name)(spark, sf001), query, sf001)
