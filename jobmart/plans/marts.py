"""Marts: dimensions, the posting fact and the posting-skill bridge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.keys import surrogate_key
from jobmart.operators.columns import drop_missing
from jobmart.operators.dedup import distinct_members
from jobmart.operators.lookups import company_ids_in_place, lookup_job_type

JOB_TYPE_PAIRS = (
    ("job_schedule_type", "schedule_type"),
    ("job_work_from_home", "work_from_home"),
    ("job_no_degree_mention", "no_degree_mention"),
    ("job_health_insurance", "health_insurance"),
)


def dim_companies(companies: DataFrame) -> DataFrame:
    """Company dimension keyed on the canonical name."""
    kept = drop_missing(companies, ["company_name_clean"])
    return kept.select(
        surrogate_key("company_name_clean").alias("company_id"),
        F.col("company_name_clean").alias("company_name"),
        "display_name",
        "job_count",
    )


def dim_locations(locations: DataFrame) -> DataFrame:
    """Location dimension keyed on the exact location string."""
    return locations.select(
        surrogate_key("job_location").alias("location_id"),
        "job_location",
        F.col("job_country_clean").alias("job_country"),
    )


def dim_skills(skills: DataFrame) -> DataFrame:
    """One row per (skill, category) seen; a skill under two categories has two rows."""
    pairs = distinct_members(drop_missing(skills, ["skill"]), ["skill", "skill_category"])
    return pairs.select(surrogate_key("skill", "skill_category").alias("skill_id"), "skill", "skill_category")


def dim_job_types(stg: DataFrame) -> DataFrame:
    """Junk dimension of observed schedule and flag combinations (NULL a value of its own)."""
    combos = distinct_members(stg, [f for f, _ in JOB_TYPE_PAIRS])
    return combos.select(
        surrogate_key(*[f for f, _ in JOB_TYPE_PAIRS]).alias("job_type_id"),
        *[F.col(f).alias(d) for f, d in JOB_TYPE_PAIRS],
    )


def fact_jobs(stg: DataFrame, companies: DataFrame, locations: DataFrame, job_types: DataFrame,
              carried: Sequence[str] = ()) -> DataFrame:
    """One row per staged posting with nullable company, location and job-type keys.

    * company: the result of a left join of the normalised name to the
      company dimension (placeholder spellings other than exactly
      ``confidential`` get NULL), computed in place because the dimension is
      built from the same rows (see
      :func:`jobmart.operators.lookups.company_ids_in_place`): no shuffle of
      the fact, no skew from a dominant employer.
    * location: the location dimension holds every non-NULL location of the
      same staging rows and its key is a pure function of the text, so the key
      is computed in place (``NULL`` for a NULL location) instead of joined:
      the same result without a shuffle of the fact.
    * job type: ``=`` join on all four attributes against the (small, checked)
      junk dimension, so a NULL attribute never matches.

    Every dimension is unique on its join key (each is a group-by or distinct
    on it), so no join can fan out and no post-join deduplication is needed.
    ``locations`` is accepted for symmetry with the other lookups. ``carried``
    names further staging columns to append.
    """
    del locations
    with_company = company_ids_in_place(stg, companies)
    with_type = lookup_job_type(with_company, job_types, JOB_TYPE_PAIRS)
    return with_type.select(
        surrogate_key("raw_id").alias("job_id"),
        "raw_id",
        "company_id",
        F.when(F.col("job_location").isNotNull(), surrogate_key("job_location")).alias("location_id"),
        "job_type_id",
        "job_title_short",
        "job_title",
        "job_via",
        "salary_rate",
        "salary_year_avg",
        "salary_hour_avg",
        "job_posted_date",
        "ingestion_date",
        *carried,
    )


def bridge_job_skills(skills: DataFrame, fact: DataFrame | None = None, dim: DataFrame | None = None,
                      carried: Sequence[str] = ()) -> DataFrame:
    """Posting-skill link, one row per listed skill element (not distinct).

    Built from the skill rows of the same staging as the fact and the skill
    dimension, both parents contain every (non-NULL) child key and both keys
    are pure functions of the child's columns, so they are computed in place:
    the inner joins would be identity lookups costing two shuffles of the
    largest table. Use :func:`jobmart.operators.lookups.attach_job_ids` and
    :func:`~jobmart.operators.lookups.attach_skill_ids` when the parents come
    from elsewhere. ``carried`` names further skill columns to append.
    """
    del fact, dim
    listed = drop_missing(skills, ["skill"])
    return listed.select(
        surrogate_key("raw_id").alias("job_id"),
        surrogate_key("skill", "skill_category").alias("skill_id"),
        "skill_category",
        *carried,
    )
