"""Plan properties the design relies on, read from explain() output."""

from __future__ import annotations

import contextlib
import io

import pytest

from jobmart.plans import analytics
from jobmart.plans.profile import export_text
from jobmart.plans.raw import jobs_raw
from jobmart.plans.warehouse import model_graph
from jobmart.sources.files import read_table
from jobmart.operators.profiling import profile_nulls


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def export(spark, sf001):
    return read_table(spark, sf001, "job_export")


def test_raw_load_numbers_rows_without_a_range_window(export):
    plan = plan_of(jobs_raw(export, "2024-01-01 00:00:00"))
    assert "row_number()" not in plan
    assert "rangepartitioning" not in plan.lower()


def test_profile_reads_only_the_text_columns(export):
    plan = plan_of(profile_nulls(export_text(export)))
    read_schema = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "source_file" not in read_schema and "line_no" not in read_schema


def test_skill_demand_needs_no_bridge_or_fact_join(export):
    wh = model_graph(jobs_raw(export, "2024-01-01 00:00:00"))
    plan = plan_of(analytics.skill_demand_by_title(wh.stg_jobs))
    assert "Generate explode" in plan
    assert "md5" not in plan.split("Generate explode")[1]


def test_country_summary_aggregates_before_the_location_join(export):
    wh = model_graph(jobs_raw(export, "2024-01-01 00:00:00"))
    plan = plan_of(analytics.postings_per_country_month(wh.fact_jobs, wh.dim_locations))
    join_at = min(i for i in (plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin")) if i >= 0)
    assert "partial_count" in plan[join_at:]


def test_fact_build_has_no_shuffle_join(spark, export):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = model_graph(jobs_raw(export, "2024-01-01 00:00:00"))
        plan = plan_of(wh.fact_jobs)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    # The company key needs only the lookup of the (at most one) blank company.
    assert "BroadcastHashJoin [lower(trim(company_name" in plan
