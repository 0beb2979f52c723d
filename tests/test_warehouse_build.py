"""End to end on a small hand-worked export: every model, the checks, refresh and the gate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobmart.functions.keys import surrogate_key
from jobmart.operators.quality import DataQualityError, check_relationships, check_unique, enforce, quality_report
from jobmart.plans.warehouse import WAREHOUSE_CHECKS, build_warehouse, model_graph
from jobmart.plans.raw import jobs_raw
from jobmart.schemas import EXPORT_TEXT_COLUMNS

DEFAULTS = {
    "job_title_short": "Data Engineer", "job_title": "Platform Engineer", "job_location": "Austin, TX",
    "job_via": "via Board", "job_schedule_type": "Full-time", "job_work_from_home": "False",
    "search_location": "Texas", "job_posted_date": "2023-06-16 13:44:15", "job_no_degree_mention": "False",
    "job_health_insurance": "True", "job_country": "United States", "salary_rate": "year",
    "salary_year_avg": "120000.0", "salary_hour_avg": None, "company_name": "Acme",
    "job_skills": "['python', 'sql']", "job_type_skills": "{'programming': ['python', 'sql']}",
}

# Hand-worked postings; columns not given take the defaults above.
ROWS = [
    dict(job_title="A", company_name="Acme", job_location="Austin, TX", job_country="Sudan",
         job_schedule_type="Full-time", job_type_skills="{'programming': ['python', 'sql']}"),
    dict(job_title="A", company_name="Acme", job_location="Austin, TX", job_country="United States",
         job_schedule_type="Contractor", job_type_skills="{'cloud': ['aws']}"),
    dict(job_title="A", company_name="ACME", job_location="Austin, TX", job_country="United States",
         job_schedule_type="Full-time", job_type_skills="{'programming': [' sql ', 'sql']}"),
    dict(job_title=None, company_name="Ghost", job_location="Oslo", job_country="Norway",
         job_schedule_type="Full-time", job_type_skills="{'os': ['linux']}"),
    dict(job_title="B", company_name="Confidential", job_location="Anywhere", job_country="Germany",
         job_schedule_type=None, job_type_skills="{'databases': ['mongodb'], 'programming': ['mongodb']}"),
    dict(job_title="C", company_name="Unknown Ltd", job_location="United States", job_country="Sudan",
         job_schedule_type="Full-time", job_type_skills="{}"),
    dict(job_title="D", company_name=None, job_location="United States", job_country="United States",
         job_schedule_type="Full-time", job_type_skills="[invalid}"),
    dict(job_title="E", company_name="Beta", job_location=None, job_country="France",
         job_schedule_type="Part-time", job_type_skills=None),
    dict(job_title="E", company_name="Beta", job_location=None, job_country="France",
         job_schedule_type="Part-time", job_type_skills=None),
]


def export_frame(spark, rows=ROWS):
    data = []
    for i, r in enumerate(rows, start=1):
        full = {**DEFAULTS, **r}
        data.append((i * 10, "export_a.csv", *[full[c] for c in EXPORT_TEXT_COLUMNS]))
    schema = "line_no long, source_file string, " + ", ".join(f"{c} string" for c in EXPORT_TEXT_COLUMNS)
    return spark.createDataFrame(data, schema)


ACCEPTED_TITLES = ["Data Analyst", "Data Engineer", "Data Scientist", "Business Analyst", "Software Engineer",
                   "Senior Data Engineer", "Senior Data Scientist", "Senior Data Analyst",
                   "Machine Learning Engineer", "Cloud Engineer"]
ACCEPTED_CATEGORIES = ["programming", "analyst_tools", "cloud", "libraries", "other", "databases", "os",
                       "webframeworks", "async", "sync"]


@pytest.fixture(scope="module")
def accepted(spark):
    rows = [("job_title_short", v, i + 1) for i, v in enumerate(ACCEPTED_TITLES)]
    rows += [("skill_category", v, i + 1) for i, v in enumerate(ACCEPTED_CATEGORIES)]
    return spark.createDataFrame(rows, "column_name string, value string, position int")


@pytest.fixture(scope="module")
def wh(spark):
    return model_graph(jobs_raw(export_frame(spark), "2024-01-01 00:00:00"))


def test_staging_keeps_lowest_id_per_key(wh):
    assert sorted(r["raw_id"] for r in wh.stg_jobs.collect()) == [1, 3, 5, 6, 7, 8]
    assert sorted(r["raw_id"] for r in wh.fact_jobs.collect()) == [1, 3, 5, 6, 7, 8]


def test_companies(wh):
    got = {(r[0], r[1], r[2]) for r in wh.int_companies_deduped.collect()}
    assert got == {("acme", "ACME", 2), ("beta", "Beta", 1), ("confidential", "Confidential", 3)}


def test_locations(wh):
    got = dict(wh.dim_locations.select("job_location", "job_country").collect())
    assert got == {"Austin, TX": "United States", "Anywhere": "Remote", "United States": None}


def test_dimensions(wh):
    assert sorted(r[0] or "" for r in wh.dim_job_types.select("schedule_type").collect()) == \
        ["", "Full-time", "Part-time"]
    skills = {(r[0], r[1]) for r in wh.dim_skills.select("skill", "skill_category").collect()}
    assert skills == {("python", "programming"), ("sql", "programming"), ("mongodb", "programming"),
                      ("mongodb", "databases")}


def test_fact_null_keys(wh):
    rows = {r["raw_id"]: r for r in wh.fact_jobs.collect()}
    assert [i for i in sorted(rows) if rows[i]["company_id"] is None] == [6, 7]
    assert [i for i in sorted(rows) if rows[i]["job_type_id"] is None] == [5]
    assert [i for i in sorted(rows) if rows[i]["location_id"] is None] == [8]


def test_bridge_is_not_distinct(wh, spark):
    bridge = wh.bridge_job_skills.collect()
    assert len(bridge) == 6
    per_job = {}
    for r in bridge:
        per_job.setdefault(r["job_id"], []).append(r)
    job3 = spark.range(1).select(surrogate_key(F.lit(3).cast("bigint"))).first()[0]
    assert len(per_job[job3]) == 2 and per_job[job3][0] == per_job[job3][1]


def test_all_checks_pass_and_refresh_replaces(spark, accepted, tmp_path):
    export = export_frame(spark)
    root = str(tmp_path / "wh")
    first = build_warehouse(export, accepted, root, "2024-01-01 00:00:00")
    report = {r["check_name"]: r for r in first.report.collect()}
    assert len(report) == 37 and all(r["passed"] for r in report.values())
    assert first.rows_loaded == 9
    snapshot = {n: sorted(map(tuple, t.collect()), key=repr) for n, t in first.warehouse.tables().items()}
    second = build_warehouse(export, accepted, root, "2024-01-01 00:00:00")
    again = {n: sorted(map(tuple, t.collect()), key=repr) for n, t in second.warehouse.tables().items()}
    assert again == snapshot


def test_gate_fails_after_writing(spark, accepted, tmp_path):
    rows = [*ROWS, dict(job_title="Z", job_title_short="Astronaut")]
    root = str(tmp_path / "bad")
    with pytest.raises(DataQualityError) as err:
        build_warehouse(export_frame(spark, rows), accepted, root, "2024-01-01 00:00:00")
    assert err.value.failed == ["accepted_values_stg_jobs_job_title_short"]
    assert spark.read.parquet(f"{root}/marts/fact_jobs").count() == 7


def test_injected_faults(spark, wh, accepted):
    tables = wh.tables()
    doubled = tables["dim_companies"].unionByName(tables["dim_companies"].limit(1))
    dup = check_unique(doubled, "company_id").collect()
    assert len(dup) == 1 and dup[0]["n_rows"] == 2
    broken = {**tables, "dim_companies": doubled}
    with pytest.raises(DataQualityError):
        enforce(quality_report(broken, WAREHOUSE_CHECKS, accepted))
    no_anywhere = tables["dim_locations"].filter(F.col("job_location") != "Anywhere")
    orphans = check_relationships(tables["fact_jobs"], "location_id", no_anywhere, "location_id").collect()
    assert [r["raw_id"] for r in orphans] == [5]


def test_build_from_csv_equals_build_from_frame(spark, tmp_path):
    import csv

    from jobmart.plans.warehouse import build_warehouse_from_csv, default_accepted_values

    path = tmp_path / "export.csv"
    with path.open("w", newline="") as fh:
        writer = csv.writer(fh)
        writer.writerow(EXPORT_TEXT_COLUMNS)
        for r in ROWS:
            full = {**DEFAULTS, **r}
            # A missing cell is written empty, as exports write it.
            writer.writerow(["" if full[c] is None else full[c] for c in EXPORT_TEXT_COLUMNS])
    from_csv = build_warehouse_from_csv(spark, str(path), str(tmp_path / "csv_wh"), "2024-01-01 00:00:00")
    from_frame = build_warehouse(export_frame(spark), default_accepted_values(spark), str(tmp_path / "df_wh"),
                                 "2024-01-01 00:00:00")
    for name in ("fact_jobs", "bridge_job_skills", "dim_companies", "dim_skills"):
        a = sorted(map(tuple, getattr(from_csv.warehouse, name).collect()), key=repr)
        b = sorted(map(tuple, getattr(from_frame.warehouse, name).collect()), key=repr)
        assert a == b, name


def test_company_keys_in_place_equal_the_lookup_join(spark):
    from jobmart.operators.lookups import company_ids_in_place, lookup_company
    from jobmart.plans.intermediate import int_companies_deduped
    from jobmart.plans.marts import dim_companies

    # Made-up company names covering every placeholder case, including blank ones.
    names = ["Acme", " acme ", "ACME", "Confidential", "confidential", "Confidential Jobs", "UNKNOWN",
             "Unknown Ltd", "", "   ", None, "Beta", "Ünïcode GmbH", "  ", "confidential "]
    stg = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "raw_id long, company_name string")
    for rows in (stg, stg.filter("company_name is null or company_name != '   ' and company_name != '  '")):
        dim = dim_companies(int_companies_deduped(rows))
        want = {r["raw_id"]: r["company_id"] for r in lookup_company(rows, dim).collect()}
        got = {r["raw_id"]: r["company_id"] for r in company_ids_in_place(rows, dim).collect()}
        assert got == want


def test_stored_fact_pushes_date_filters_to_the_scan(spark, accepted, tmp_path):
    import contextlib
    import io

    root = str(tmp_path / "wh")
    build_warehouse(export_frame(spark), accepted, root, "2024-01-01 00:00:00")
    fact = spark.read.parquet(f"{root}/marts/fact_jobs")
    recent = fact.filter(F.col("job_posted_date") >= F.lit("2023-06-01").cast("timestamp_ntz"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        recent.explain()
    scan = [line for line in out.getvalue().splitlines() if "FileScan" in line][0]
    assert "PushedFilters" in scan and "job_posted_date" in scan.split("PushedFilters")[1]
    assert recent.count() == 6


def test_skill_lookups(wh, spark):
    from jobmart.plans.star import jobs_requiring_skill, skills_of_job

    job = {i: spark.range(1).select(surrogate_key(F.lit(i).cast("bigint"))).first()[0] for i in (1, 3, 5)}
    sql_jobs = sorted(r["raw_id"] for r in jobs_requiring_skill(wh.fact_jobs, wh.bridge_job_skills, wh.dim_skills, "sql").collect())
    assert sql_jobs == [1, 3]
    mongo_jobs = [r["raw_id"] for r in jobs_requiring_skill(wh.fact_jobs, wh.bridge_job_skills, wh.dim_skills, "mongodb").collect()]
    assert mongo_jobs == [5]
    of_three = [(r["skill"], r["skill_category"]) for r in skills_of_job(wh.bridge_job_skills, wh.dim_skills, job[3]).collect()]
    assert of_three == [("sql", "programming"), ("sql", "programming")]
    assert skills_of_job(wh.bridge_job_skills, wh.dim_skills, "no-such-job").count() == 0
