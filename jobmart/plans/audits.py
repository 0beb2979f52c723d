"""Review reports for the cleaning rules: what they merged and what they overrode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import bucket_placeholders, country_from_location


def company_name_variants(stg: DataFrame) -> DataFrame:
    """Per canonical company, each original spelling (NULL included) and its staged postings.

    One grouping on (canonical name, spelling): partial aggregation keeps a
    hot employer's many rows to one row per task and spelling.
    """
    named = stg.select(bucket_placeholders("company_name").alias("company_name_clean"), "company_name")
    return named.groupBy("company_name_clean", "company_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_postings")
    )


def location_country_conflicts(stg: DataFrame) -> DataFrame:
    """Locations whose corrected country differs from the scraper's (NULLs compared as values)."""
    per_location = stg.filter(F.col("job_location").isNotNull()).groupBy("job_location").agg(
        F.min("job_country").alias("source_country"), F.count(F.lit(1)).cast("bigint").alias("n_postings")
    )
    corrected = per_location.withColumn(
        "job_country_clean", country_from_location("job_location", "source_country")
    )
    return corrected.filter(~F.col("job_country_clean").eqNullSafe(F.col("source_country"))).select(
        "job_location", "source_country", "job_country_clean", "n_postings"
    )


def unmerged_company_spellings(companies: DataFrame) -> DataFrame:
    """Pairs of canonical company names that are one inserted, deleted or replaced character apart.

    Every name is indexed by what is left without each of its characters.
    Names that differ in one character leave the same rest at the same place,
    and a name with a character more leaves the other name.
    """
    name, length = F.col("company_name"), F.length("company_name")
    rests = F.transform(F.when(length > 0, F.sequence(F.lit(1), length)), lambda i: F.xxhash64(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, length)))
    whole = F.transform(F.when(length > 0, F.sequence(F.lit(1), length)), lambda i: F.xxhash64(
        F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, length))))
    side = lambda end, *keys: companies.select(name.alias(f"name_{end}"), F.col("job_count").alias(f"count_{end}"), *keys)
    replaced = side("a", F.posexplode(rests).alias("at", "rest")).join(
        side("b", F.posexplode(rests).alias("at", "rest")), ["at", "rest"]).filter("name_a < name_b")
    inserted = side("a", F.xxhash64(name).alias("rest")).join(
        side("b", F.explode(F.array_distinct(whole)).alias("rest")), "rest")
    columns = ["name_a", "count_a", "name_b", "count_b"]
    pairs = replaced.select(*columns).union(inserted.select(*columns)).filter(F.levenshtein("name_a", "name_b") == 1)
    in_order = F.col("name_a") < F.col("name_b")
    pick = lambda c, d: F.when(in_order, F.col(c)).otherwise(F.col(d))
    return pairs.select(
        pick("name_a", "name_b").alias("company_name_a"), pick("name_b", "name_a").alias("company_name_b"),
        pick("count_a", "count_b").alias("job_count_a"), pick("count_b", "count_a").alias("job_count_b"))
