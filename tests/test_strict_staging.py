"""Staging on hand-made lines: what fails a load, and skill maps with a missing category."""

from __future__ import annotations

import pytest

from jobmart.operators.profiling import profile_invalid_literals
from jobmart.plans.analytics import posting_skills, skill_pairs
from jobmart.plans.intermediate import int_job_type_skills
from jobmart.plans.raw import jobs_raw
from jobmart.plans.staging import stg_jobs
from jobmart.plans.star import skills_subset_check
from jobmart.schemas import EXPORT_TEXT_COLUMNS

LINE = {"job_title": "t", "company_name": "c", "job_location": "l", "job_posted_date": "2023-06-01 10:00:00"}


def staged(spark, *lines):
    rows = [(k, "f", *[{**LINE, **line}.get(c) for c in EXPORT_TEXT_COLUMNS]) for k, line in enumerate(lines, 1)]
    types = ", ".join(f"{c} string" for c in EXPORT_TEXT_COLUMNS)
    return stg_jobs(jobs_raw(spark.createDataFrame(rows, f"line_no long, source_file string, {types}"), "2024-01-01 00:00:00"))


def test_bad_text_counts_only_in_kept_rows(spark):
    flag = {"job_work_from_home": "maybe"}
    assert len(staged(spark, {}, flag).collect()) == 1
    with pytest.raises(Exception, match="maybe"):
        staged(spark, flag, {}).collect()


@pytest.mark.parametrize("line", [{"salary_year_avg": "12f"}, {"salary_year_avg": "Infinity"}, {"job_posted_date": "2023"},
                                  {"job_posted_date": "2023-06-01 10:00:00+05:00"}, {"job_health_insurance": "yes"}])
def test_casts_refuse_what_is_not_plainly_a_value(spark, line):
    with pytest.raises(Exception, match="is not a valid"):
        staged(spark, line).collect()


def test_a_missing_category_hides_no_skills(spark):
    stg = staged(spark, {"job_skills": "['python', 'sql', 'go']", "job_type_skills": "{'p': ['sql', 'python'], 'c': None}"})
    assert {r.skill for r in posting_skills(stg).collect()} == {"python", "sql"}
    assert {r.skill for r in int_job_type_skills(stg).collect() if r.skill} == {"python", "sql"}
    assert [tuple(r)[1:] for r in skill_pairs(stg).collect()] == [("python", "sql")]
    assert [r.skill for r in skills_subset_check(stg).collect()] == ["go"]


def test_literals_count_by_the_kind_of_their_value(spark):
    cells = ["['a']", "(['a'])", "\t['a']", "[{1}]", "('a',)", "{'a': 1}", "[a", None]
    counted = profile_invalid_literals(spark.createDataFrame([(c,) for c in cells], "x string"), {"x": "list"})
    assert [tuple(r) for r in counted.collect()] == [("x", 3)]
