"""Profile operators against pandas on a small table with NULLs and repeats."""

from __future__ import annotations

import pandas as pd

from jobmart import jobs
from jobmart.functions.grammar import is_valid_timestamp_text
from jobmart.operators.profiling import (
    profile_cardinality,
    profile_duplicates,
    profile_invalid_dates,
    profile_nulls,
    profile_schema,
    top_values,
)
from jobmart.plans.profile import SALARY_COLUMNS, export_text, profile_report
from jobmart.sources.files import read_table

ROWS = [
    ("a", "2023-01-01 10:00:00", "x", "1"),
    ("a", "2023-01-01 10:00:00", "x", "1"),
    (None, None, "x", None),
    (None, None, "x", None),
    ("b", "2023-02-30", "y", "2.5"),
    ("c", "not a date", None, "3"),
    ("A", "2023-03-01", "y", "True"),
]
SCHEMA = "name string, posted string, country string, num string"


def test_profiles_match_pandas(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    pdf = pd.DataFrame(ROWS, columns=["name", "posted", "country", "num"])
    nulls = {r["column_name"]: r["null_count"] for r in profile_nulls(df).collect()}
    assert nulls == pdf.isna().sum().to_dict()
    dup = profile_duplicates(df).first()[0]
    assert dup == len(pdf) - len(pdf.drop_duplicates())
    card = {r["column_name"]: r["distinct_values"] for r in profile_cardinality(df, ["name", "country"]).collect()}
    assert card == {"name": pdf["name"].nunique(), "country": pdf["country"].nunique()}
    # Two NULLs, an impossible date and free text; three dates are valid.
    assert profile_invalid_dates(df, "posted", is_valid_timestamp_text).first()[0] == 4
    top = [(r["rank"], r["country"], r["n_rows"]) for r in top_values(df, "country", 1).collect()]
    assert top == [(1, "x", 4)]
    schema = {r["column_name"]: (r["position"], r["data_type"], r["non_null"], r["n_rows"])
              for r in profile_schema(df).collect()}
    assert schema["name"] == (1, "string", 5, 7)
    assert schema["num"][1] == "string" and schema["num"][2] == 5


def test_the_report_equals_the_single_profiles(spark, sf0001):
    export = read_table(spark, sf0001, "job_export")
    found = {(r.section, r.name): r.value for r in jobs.profile_export(spark, sf0001).collect()}
    text = export_text(export)
    schema = profile_schema(text).collect()
    expected = {("shape", "rows"): str(export.count())}
    for r in schema:
        expected |= {("type", r.column_name): r.data_type, ("non_null", r.column_name): str(r.non_null),
                     ("nulls", r.column_name): str(r.n_rows - r.non_null)}
    expected |= {("salary_nulls", c): expected["nulls", c] for c in SALARY_COLUMNS}
    expected |= {("cardinality", r.column_name): str(r.distinct_values) for r in jobs.profile_cardinality(spark, sf0001).collect()}
    expected |= {("invalid_literals", r.column_name): str(r.invalid_cells) for r in jobs.profile_invalid_literals(spark, sf0001).collect()}
    expected |= {("remote_flag", r.value): str(r.n_rows) for r in jobs.remote_flag_counts(spark, sf0001).collect()}
    expected |= {("top_countries", r.job_country): str(r.n_rows) for r in jobs.top_countries(spark, sf0001).collect()}
    expected["duplicates", "duplicate_rows"] = str(jobs.profile_duplicates(spark, sf0001).first()[0])
    expected["invalid_dates", "job_posted_date"] = str(jobs.profile_invalid_dates(spark, sf0001).first()[0])
    sample = {k: v for k, v in found.items() if k[0] == "sample"}
    assert {k: v for k, v in found.items() if k not in sample} == expected and len(sample) == 5


def test_an_export_without_rows_has_a_report(spark, sf0001):
    found = {(r.section, r.name): r.value for r in profile_report(read_table(spark, sf0001, "job_export").limit(0)).collect()}
    assert found["shape", "rows"] == "0" and found["type", "job_via"] == "null" and found["invalid_literals", "job_skills"] == "0"
