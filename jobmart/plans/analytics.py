"""Analytical questions over the posting marts.

The unit of most questions is a (posting, skill name) pair: a posting
requires a skill when any of its category arrays lists it. That set is
computed per staged row from its own skill map (trimmed, de-duplicated,
NULLs dropped), which equals joining the bridge to the skill dimension and
the fact but needs no shuffle. :func:`posting_skills_from_marts` computes the
same pairs from stored marts when staging is not at hand.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.keys import surrogate_key
from jobmart.operators.itemsets import frequent_sets
from jobmart.operators.lookups import broadcast_if_bounded

POSTING_COLUMNS = ("raw_id", "job_title_short", "job_posted_date", "salary_year_avg", "job_location",
                   "company_name_normalized")


def skill_set(m: Column) -> Column:
    """Distinct, trimmed, non-NULL skill names over all category arrays of a skill map."""
    flat = F.flatten(F.filter(F.map_values(m), lambda skills: skills.isNotNull()))
    trimmed = F.transform(flat, lambda x: F.trim(x))
    return F.array_distinct(F.filter(trimmed, lambda x: x.isNotNull()))


def posting_skills(stg: DataFrame) -> DataFrame:
    """One row per staged posting and distinct skill name it requires."""
    return stg.select(
        surrogate_key("raw_id").alias("job_id"), *POSTING_COLUMNS,
        F.explode(skill_set(F.col("job_type_skills"))).alias("skill"),
    )


def posting_skills_from_marts(fact: DataFrame, bridge: DataFrame, dim_skills: DataFrame) -> DataFrame:
    """The same (posting, skill name) pairs from stored marts: bridge, skill names, fact."""
    names = broadcast_if_bounded(dim_skills.select("skill_id", "skill"))
    pairs = bridge.join(names, "skill_id").select("job_id", "skill").distinct()
    return pairs.join(fact.select("job_id", "raw_id", "job_title_short", "job_posted_date", "salary_year_avg"),
                      "job_id")


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month").cast("date")


def skill_demand_by_title(stg: DataFrame) -> DataFrame:
    """Per title family and skill: postings requiring it and their share of the family."""
    demand = posting_skills(stg).groupBy("job_title_short", "skill").agg(F.count(F.lit(1)).alias("n_postings"))
    totals = stg.groupBy("job_title_short").agg(F.count(F.lit(1)).alias("__total"))
    joined = demand.join(
        totals.withColumnRenamed("job_title_short", "__title"),
        demand["job_title_short"].eqNullSafe(F.col("__title")),
    )
    return joined.select(
        "job_title_short", "skill", F.col("n_postings").cast("bigint").alias("n_postings"),
        (F.col("n_postings") / F.col("__total")).alias("share"),
    )


def top_skills_per_title(stg: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most required skills per title family (ties by skill), ranked from 1."""
    demand = skill_demand_by_title(stg)
    w = Window.partitionBy("job_title_short").orderBy(F.col("n_postings").desc(), F.col("skill").asc())
    ranked = demand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("job_title_short", F.col("rank").cast("int").alias("rank"), "skill", "n_postings")


def salary_by_title(fact: DataFrame) -> DataFrame:
    """Yearly salary summary per title family."""
    s = F.col("salary_year_avg")
    return fact.groupBy("job_title_short").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_postings"),
        F.count(s).cast("bigint").alias("n_with_salary"),
        F.avg(s).alias("avg_salary_year"),
        F.min(s).alias("min_salary_year"),
        F.max(s).alias("max_salary_year"),
    )


def median_salary_by_skill(stg: DataFrame) -> DataFrame:
    """Exact median yearly salary of the distinct postings requiring each skill.

    ``median`` is Spark's exact percentile: its buffer holds one counter per
    distinct salary value, merged across tasks, so a hot skill costs memory
    in proportion to distinct salaries, not to postings.
    """
    paid = posting_skills(stg).filter(F.col("salary_year_avg").isNotNull())
    return paid.groupBy("skill").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_postings"),
        F.median("salary_year_avg").cast("double").alias("median_salary"),
    )


def remote_share_by_title(stg: DataFrame) -> DataFrame:
    """Share of staged postings per title family that allow work from home."""
    remote = F.count_if(F.col("job_work_from_home") == F.lit(True))
    return stg.groupBy("job_title_short").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_postings"), remote.cast("bigint").alias("n_remote")
    ).withColumn("remote_share", F.col("n_remote") / F.col("n_postings"))


def _country_month_partials(fact: DataFrame) -> DataFrame:
    """Fact pre-aggregated per (location, month) before it meets the location dimension."""
    return fact.groupBy("location_id", _month("job_posted_date").alias("month")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("salary_year_avg").alias("__sum"),
        F.count("salary_year_avg").alias("__cnt"),
    )


def postings_per_country_month(fact: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Postings and average yearly salary per corrected country and posting month.

    The fact is aggregated per (location, month) first, so the join with the
    location dimension sees one row per location and month, not per posting.
    """
    parts = _country_month_partials(fact)
    countries = dim_locations.select("location_id", F.col("job_country").alias("country"))
    joined = parts.join(countries, "location_id", "left")
    return joined.groupBy("country", "month").agg(
        F.sum("__n").cast("bigint").alias("n_postings"),
        (F.sum("__sum") / F.sum("__cnt")).alias("avg_salary_year"),
    )


def company_postings_by_month(fact: DataFrame, dim_companies: DataFrame) -> DataFrame:
    """Monthly posting counts per company, named from the company dimension."""
    counts = (
        fact.filter(F.col("company_id").isNotNull() & F.col("job_posted_date").isNotNull())
        .groupBy("company_id", _month("job_posted_date").alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_postings"))
    )
    names = dim_companies.select("company_id", "company_name")
    return counts.join(names, "company_id", "left").select("company_id", "company_name", "month", "n_postings")


def skill_pairs(stg: DataFrame) -> DataFrame:
    """One row per posting and unordered pair of distinct skill names it requires.

    Each posting's skill set is sorted once; every skill is then paired with
    the ones after it, one row at a time, so no join or group is needed and
    a long set never fills one array with all its pairs.
    """
    sets = stg.select("raw_id", F.array_sort(skill_set(F.col("job_type_skills"))).alias("skills"))
    firsts = sets.select("raw_id", "skills", F.posexplode("skills").alias("at", "skill_a"))
    after = F.slice("skills", F.col("at") + 2, F.size("skills"))
    return firsts.select("raw_id", "skill_a", F.explode(after).alias("skill_b"))


def skill_pair_cooccurrence(stg: DataFrame) -> DataFrame:
    """Postings requiring both skills of each unordered pair (skill_a < skill_b)."""
    return skill_pairs(stg).groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).cast("bigint").alias("n_postings"))


def skill_share_by_month(stg: DataFrame) -> DataFrame:
    """Monthly share of postings requiring each skill (postings without a date excluded)."""
    dated = posting_skills(stg).filter(F.col("job_posted_date").isNotNull())
    demand = dated.groupBy(_month("job_posted_date").alias("month"), "skill").agg(
        F.count(F.lit(1)).alias("n_postings")
    )
    totals = stg.filter(F.col("job_posted_date").isNotNull()).groupBy(
        _month("job_posted_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("__total"))
    return demand.join(totals, "month").select(
        "month", "skill", F.col("n_postings").cast("bigint").alias("n_postings"),
        (F.col("n_postings") / F.col("__total")).alias("share"),
    )


def job_board_share(stg: DataFrame) -> DataFrame:
    """Share of staged postings per job board, ranked (ties by board, NULL last).

    The ranking window sees one row per board.
    """
    counts = stg.groupBy("job_via").agg(F.count(F.lit(1)).alias("n_postings"))
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("n_postings").desc(), F.col("job_via").asc_nulls_last())
    return counts.select(
        "job_via",
        F.col("n_postings").cast("bigint").alias("n_postings"),
        (F.col("n_postings") / F.sum("n_postings").over(everything)).alias("share"),
        F.row_number().over(ordered).cast("int").alias("rank"),
    )


def approx_distinct_companies_by_country(fact: DataFrame, dim_locations: DataFrame,
                                         lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct companies per corrected country from mergeable HLL sketches.

    A sketch per location is built with partial aggregation, the sketches
    (not the postings) meet the location dimension, and they are unioned per
    country. With ``lg_config_k=14`` the relative error is about 0.8%.
    """
    per_location = fact.groupBy("location_id").agg(
        F.hll_sketch_agg(F.col("company_id"), lg_config_k).alias("__sketch")
    )
    countries = dim_locations.select("location_id", F.col("job_country").alias("country"))
    joined = per_location.join(countries, "location_id", "left")
    return joined.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_union_agg("__sketch", True)).cast("bigint").alias("approx_companies")
    )


def approx_salary_quantiles_by_title(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """25th, 50th and 90th percentile yearly salary per title family (Greenwald-Khanna).

    Rank error is at most ``n / accuracy``; the sketch is merged across tasks.
    """
    q = F.percentile_approx("salary_year_avg", [0.25, 0.5, 0.9], accuracy)
    paid = fact.filter(F.col("salary_year_avg").isNotNull())
    return paid.groupBy("job_title_short").agg(q.alias("__q")).select(
        "job_title_short",
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p90"),
    )


def approx_top_skills(stg: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most required skills with their posting counts.

    Counting per skill name is a partial aggregate with one row per skill and
    task, so the counts are exact at no extra cost; the top ``k`` is a
    per-partition top-k and a small merge.
    """
    demand = posting_skills(stg).groupBy("skill").agg(F.count(F.lit(1)).cast("bigint").alias("approx_postings"))
    return demand.orderBy(F.col("approx_postings").desc(), F.col("skill").asc()).limit(k)


def skill_demand_by_country(stg: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Per corrected country and skill: postings requiring it and their share of the country.

    Postings are counted per (location, skill) and per location first, so the
    location dimension joins a pre-aggregated table, not every posting. A
    posting without a location, or whose location has no country, counts
    under a NULL country.
    """
    countries = dim_locations.select("job_location", F.col("job_country").alias("country"))
    demand = posting_skills(stg).groupBy("job_location", "skill").agg(F.count(F.lit(1)).alias("__n"))
    demand = demand.join(countries, "job_location", "left").groupBy("country", "skill").agg(
        F.sum("__n").alias("n_postings"))
    totals = stg.groupBy("job_location").agg(F.count(F.lit(1)).alias("__n"))
    totals = totals.join(countries, "job_location", "left").groupBy(F.col("country").alias("__country")).agg(
        F.sum("__n").alias("__total"))
    return demand.join(totals, demand["country"].eqNullSafe(F.col("__country"))).select(
        "country", "skill", F.col("n_postings").cast("bigint").alias("n_postings"),
        (F.col("n_postings") / F.col("__total")).alias("share"),
    )


def posting_cube(fact: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Postings, companies and salaries by quarter, country and title family, with all subtotals.

    The fact is counted per company first, so the eight groupings see one row
    per company and combination, not per posting.
    """
    countries = dim_locations.select("location_id", F.col("job_country").alias("country"))
    quarter = F.trunc("job_posted_date", "quarter").cast("date").alias("quarter")
    measures = [F.count(F.lit(1)).alias("n"), F.count("salary_year_avg").alias("paid"), F.sum("salary_year_avg").alias("salary")]
    per_location = fact.groupBy(quarter, "location_id", "job_title_short", "company_id").agg(*measures)
    per_company = per_location.join(countries, "location_id", "left").groupBy(
        "quarter", "country", "job_title_short", "company_id").agg(*[F.sum(c).alias(c) for c in ("n", "paid", "salary")])
    flags = {"all_quarters": "quarter", "all_countries": "country", "all_titles": "job_title_short"}
    cube = per_company.cube("quarter", "country", "job_title_short").agg(
        *[(F.grouping(c) == 1).alias(flag) for flag, c in flags.items()],
        F.sum("n").alias("n_postings"), F.count_distinct("company_id").alias("n_companies"),
        F.sum("paid").alias("n_with_salary"), (F.sum("salary") / F.nullif(F.sum("paid"), F.lit(0))).alias("avg_salary_year"))
    # Without postings there is no grand total either.
    return cube.filter("n_postings > 0").select(
        *flags, *flags.values(), "n_postings", "n_companies", "n_with_salary", "avg_salary_year")


def skill_bundles(stg: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Every set of two or more skills that at least ``min_share`` of all postings require together."""
    total = stg.count()
    least = max(1, ceil(Fraction(str(min_share)) * total))
    found = frequent_sets(stg.select(skill_set(F.col("job_type_skills")).alias("skills")), "skills", least)
    return stg.sparkSession.createDataFrame(
        [(skills, len(skills), n, n / total) for skills, n in found],
        "skills array<string>, n_skills int, n_postings bigint, share double")
