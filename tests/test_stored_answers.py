"""Jobs give the same rows from a stored warehouse as from the export."""

from __future__ import annotations

import inspect
from collections import Counter

import pytest

from jobmart import jobs

QUESTIONS = [
    "stage_postings", "companies_deduped", "locations_deduped", "job_type_skills", "fact_jobs", "bridge_job_skills", "dim_job_types",
    "star_fact_job_postings", "postings_with_all_skills", "jobs_requiring_skill", "skills_of_job", "skill_demand_by_title",
    "top_skills_per_title", "salary_by_title", "median_salary_by_skill", "remote_share_by_title", "postings_per_country_month",
    "company_postings_by_month", "skill_pair_cooccurrence", "skill_share_by_month", "job_board_share", "posting_cube",
    "approx_distinct_companies_by_country", "approx_salary_quantiles_by_title", "approx_top_skills", "skill_demand_by_country",
    "company_name_variants", "location_country_conflicts", "check_relationships",
]


@pytest.fixture(scope="module")
def root(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    jobs.build_warehouse(spark, sf0001, folder)
    return folder


def _rows(df):
    """Rows as a bag; numbers are rounded, since sums of doubles depend on their order."""
    plain = lambda v: f"{v:.6g}" if isinstance(v, float) else repr(v)
    return Counter(tuple(map(plain, r)) for r in df.select(sorted(df.columns)).collect())


@pytest.mark.parametrize("name", QUESTIONS)
def test_same_rows_from_the_stored_warehouse(spark, sf0001, root, name):
    job = getattr(jobs, name)
    assert _rows(job(spark, "/no/export/here", root=root)) == _rows(job(spark, sf0001))


def test_every_question_can_be_asked_of_a_stored_warehouse():
    """A job over the models without ``root`` would start from the export each time."""
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and not name.startswith("_") and {"_models", "_plans"} & set(job.__code__.co_names):
            assert "root" in inspect.signature(job).parameters, name
