"""Star-schema variants of the marts and lookups over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.keys import surrogate_key
from jobmart.operators.dedup import distinct_members
from jobmart.operators.lookups import broadcast_if_bounded, lookup_job_type
from jobmart.operators.nested import filter_contains_all

ATTRIBUTE_PAIRS = (
    ("job_work_from_home", "work_from_home"),
    ("job_no_degree_mention", "no_degree_mention"),
    ("job_health_insurance", "health_insurance"),
)


def star_dim_date(stg: DataFrame) -> DataFrame:
    """Calendar attributes of every observed posting date (ISO weeks, Monday first)."""
    dates = stg.select(F.to_date("job_posted_date").alias("date_key")).filter(F.col("date_key").isNotNull())
    return dates.distinct().select(
        "date_key",
        F.year("date_key").cast("int").alias("year"),
        F.quarter("date_key").cast("int").alias("quarter"),
        F.month("date_key").cast("int").alias("month"),
        F.weekofyear("date_key").cast("int").alias("iso_week"),
    )


def star_dim_location(locations: DataFrame) -> DataFrame:
    """City (text before the first comma, else NULL), corrected country and a remote flag."""
    loc = F.col("job_location")
    return locations.select(
        surrogate_key("job_location").alias("location_id"),
        "job_location",
        F.when(loc.contains(","), F.substring_index(loc, ",", 1)).alias("city"),
        F.col("job_country_clean").alias("country"),
        (loc == F.lit("Anywhere")).alias("is_remote"),
    )


def star_dim_job_attributes(stg: DataFrame) -> DataFrame:
    """Junk dimension of the three benefit flags (NULL a value of its own)."""
    combos = distinct_members(stg, [f for f, _ in ATTRIBUTE_PAIRS])
    return combos.select(
        surrogate_key(*[f for f, _ in ATTRIBUTE_PAIRS]).alias("job_attributes_id"),
        *[F.col(f).alias(d) for f, d in ATTRIBUTE_PAIRS],
    )


def star_fact_job_postings(fact: DataFrame, attributes: DataFrame) -> DataFrame:
    """Star fact: the mart fact's keys plus the attribute key, date key and a job count of 1.

    ``fact`` carries the three benefit flags of each posting besides the
    mart's own columns; the attribute key is a ``=`` lookup against the small,
    checked junk dimension.
    """
    with_attr = lookup_job_type(fact, attributes, ATTRIBUTE_PAIRS, key="job_attributes_id")
    return with_attr.select(
        "job_id", "raw_id", "company_id", "location_id", "job_type_id", "job_attributes_id",
        F.to_date("job_posted_date").alias("date_key"),
        "salary_year_avg", "salary_hour_avg",
        F.lit(1).cast("int").alias("job_count"),
    )


def postings_with_all_skills(stg: DataFrame, skills: Sequence[str] = ("python", "sql")) -> DataFrame:
    """Staged postings whose flat skill list contains every requested skill (exact)."""
    return filter_contains_all(stg, "job_skills", list(skills)).select("raw_id", "job_title_short", "company_name")


def jobs_requiring_skill(fact: DataFrame, bridge: DataFrame, dim_skills: DataFrame, skill: str = "python") -> DataFrame:
    """Each posting with a bridge row to ``skill`` (any category), once: a semi join."""
    wanted = dim_skills.filter(F.col("skill") == F.lit(skill)).select("skill_id")
    links = bridge.join(broadcast_if_bounded(wanted), "skill_id").select("job_id")
    return fact.join(links, "job_id", "left_semi").select("job_id", "raw_id", "job_title_short", "job_title")


def skills_of_job(bridge: DataFrame, dim_skills: DataFrame, job_id: str) -> DataFrame:
    """All skills one posting requires, with categories; repeated links repeat."""
    links = bridge.filter(F.col("job_id") == F.lit(job_id)).select("skill_id")
    return links.join(dim_skills, "skill_id").select("skill_id", "skill", "skill_category")


def skills_subset_check(stg: DataFrame) -> DataFrame:
    """Flat-list skills that no category array of the same posting lists (exact, untrimmed)."""
    categories = F.coalesce(F.map_values("job_type_skills"), F.array().cast("array<array<string>>"))
    listed = F.flatten(F.filter(categories, lambda skills: skills.isNotNull()))
    missing = F.array_except(F.array_distinct(F.col("job_skills")), listed)
    return stg.select("raw_id", F.explode(missing).alias("skill")).filter(F.col("skill").isNotNull())
