"""Column lists and types shared by the models."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 text columns of a posting export, in export order.
EXPORT_TEXT_COLUMNS: tuple[str, ...] = (
    "job_title_short",
    "job_title",
    "job_location",
    "job_via",
    "job_schedule_type",
    "job_work_from_home",
    "search_location",
    "job_posted_date",
    "job_no_degree_mention",
    "job_health_insurance",
    "job_country",
    "salary_rate",
    "salary_year_avg",
    "salary_hour_avg",
    "company_name",
    "job_skills",
    "job_type_skills",
)

# Columns holding Python-style literals that are repaired into JSON text.
LITERAL_COLUMNS: tuple[str, ...] = ("job_skills", "job_type_skills")

BOOLEAN_COLUMNS: tuple[str, ...] = (
    "job_work_from_home",
    "job_no_degree_mention",
    "job_health_insurance",
)
TIMESTAMP_COLUMNS: tuple[str, ...] = ("job_posted_date",)
DOUBLE_COLUMNS: tuple[str, ...] = ("salary_year_avg", "salary_hour_avg")

# A posting is identified by these four columns (NULLs equal, exact text).
POSTING_KEY: tuple[str, ...] = ("job_title", "company_name", "job_posted_date", "job_location")

SKILLS_ARRAY = T.ArrayType(T.StringType())
SKILLS_MAP = T.MapType(T.StringType(), T.ArrayType(T.StringType()))

# Raw table: a dense id in file order, the 17 text columns, and the load time.
RAW_COLUMNS: tuple[str, ...] = ("id", *EXPORT_TEXT_COLUMNS, "ingestion_date")
