"""Staging: typed, titled postings, one per posting key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import normalize_name
from jobmart.operators.columns import cast_booleans, cast_doubles, cast_timestamps, drop_missing
from jobmart.operators.dedup import drop_repeats
from jobmart.operators.nested import default_empty_collections
from jobmart.schemas import (
    BOOLEAN_COLUMNS,
    DOUBLE_COLUMNS,
    POSTING_KEY,
    SKILLS_ARRAY,
    SKILLS_MAP,
    TIMESTAMP_COLUMNS,
)

STAGED_COLUMNS: tuple[str, ...] = (
    "raw_id",
    "job_title_short",
    "job_title",
    "job_location",
    "job_country",
    "search_location",
    "company_name",
    "company_name_normalized",
    "job_via",
    "job_schedule_type",
    "job_work_from_home",
    "job_no_degree_mention",
    "job_health_insurance",
    "job_posted_date",
    "ingestion_date",
    "salary_rate",
    "salary_year_avg",
    "salary_hour_avg",
    "job_skills",
    "job_type_skills",
)


def type_details(titled: DataFrame) -> DataFrame:
    """Titled rows with flags and salaries cast and skill JSON typed.

    Text that is not a valid value fails the job rather than turning silently
    into NULL.
    """
    kept = F.col("job_title").isNotNull()
    typed = cast_booleans(titled, BOOLEAN_COLUMNS, guard=kept)
    typed = cast_doubles(typed, DOUBLE_COLUMNS, guard=kept)
    typed = default_empty_collections(typed, {"job_skills": SKILLS_ARRAY, "job_type_skills": SKILLS_MAP})
    return typed.withColumn("company_name_normalized", normalize_name("company_name")).withColumn(
        "ingestion_date", F.col("ingestion_date").cast("timestamp_ntz")
    )


def type_dates(raw: DataFrame) -> DataFrame:
    """Titled rows with the posted date cast; text that is no date fails the job."""
    return cast_timestamps(drop_missing(raw, ["job_title"]), TIMESTAMP_COLUMNS, guard=F.col("job_title").isNotNull())


def type_postings(raw: DataFrame) -> DataFrame:
    """Titled rows with every column typed."""
    return type_details(type_dates(raw))


def stg_jobs(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One staged posting per (title, company, posted time, location): the lowest id wins.

    The key uses the original company spelling and the typed date, with NULLs
    equal. The other columns are typed after deduplication, so bad text in a
    dropped duplicate does no harm. ``extra`` names further raw columns to
    carry along (e.g. ``line_no``).
    """
    survivors = type_details(drop_repeats(type_dates(raw), list(POSTING_KEY), "id"))
    return survivors.withColumnRenamed("id", "raw_id").select(*STAGED_COLUMNS, *extra)
