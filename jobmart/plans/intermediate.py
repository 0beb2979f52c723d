"""Intermediate models: canonical companies, corrected locations, flattened skills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import bucket_placeholders, country_from_location
from jobmart.operators.columns import drop_missing
from jobmart.operators.dedup import collapse_entities
from jobmart.operators.nested import explode_array, explode_map


def int_companies_deduped(stg: DataFrame) -> DataFrame:
    """One row per canonical company name, with its smallest spelling and posting count.

    Placeholder names (NULL, empty, anything mentioning confidential or
    unknown) share the ``confidential`` bucket.
    """
    cleaned = stg.select(
        bucket_placeholders("company_name").alias("company_name_clean"), "company_name"
    )
    return collapse_entities(cleaned, "company_name_clean", "company_name").select(
        "company_name_clean", "display_name", F.col("job_count").cast("bigint").alias("job_count")
    )


def int_locations_deduped(stg: DataFrame) -> DataFrame:
    """One corrected country per exact location text.

    The source country of a location is its smallest non-NULL scraper country
    (a partial aggregate, so a hot location such as ``Anywhere`` costs one row
    per task before the shuffle); ordered text rules then decide, falling back
    to that source country.
    """
    located = drop_missing(stg.select("job_location", "job_country"), ["job_location"])
    per_location = located.groupBy("job_location").agg(F.min("job_country").alias("source_country"))
    return per_location.select(
        "job_location",
        country_from_location("job_location", "source_country").alias("job_country_clean"),
    )


def int_job_type_skills(stg: DataFrame) -> DataFrame:
    """One row per posting, category and listed skill (trimmed, case kept, repeats kept).

    Both explodes are inner: empty maps and arrays give no rows. The country is
    the scraper's, uncorrected.
    """
    base = stg.select(
        "raw_id", "job_title", "company_name", "job_title_short", "job_posted_date", "job_country",
        "job_type_skills",
    )
    by_category = explode_map(base, "job_type_skills", "skill_category", "skills_array")
    return explode_array(by_category, "skills_array", "skill").select(
        "raw_id", "job_title", "company_name", "job_title_short", "job_posted_date", "job_country",
        "skill_category", "skill",
    )
