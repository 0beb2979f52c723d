"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The input folder holds Parquet tables named ``job_export``, ``job_rescrape``
and ``accepted_values`` (``{folder}/{name}.parquet``). Every job returns a
DataFrame; jobs that write tables return what they read back. They write under
``root`` where it is given, replacing or resuming what an earlier run left
there, and else in a fresh folder under the session's shared checkpoint folder.

Jobs that only ask questions of the models take ``root`` too: there it names a
warehouse that ``build_warehouse`` stored earlier. They then read its tables and leave the
export alone. Without it they derive the models from the export.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.quality import DataQualityError, enforce
from jobmart.plans import raw as raw_plans
from jobmart.plans import warehouse as wh_plans
from jobmart.plans.warehouse import DEFAULT_LOAD_TIME
from jobmart.sources.files import read_table
from jobmart.sources.sinks import load_raw, work_dir

log = logging.getLogger("jobmart")


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_export")


def _models(spark: SparkSession, data_dir: str, root: str | None = None) -> wh_plans.Warehouse:
    """The models stored under ``root``, or those over a staging table stored once in a fresh folder."""
    if root is not None:
        return wh_plans.stored_warehouse(root, spark)
    return wh_plans.stored_models(_export(spark, data_dir), work_dir(spark, "models"), DEFAULT_LOAD_TIME)


def _plans(spark: SparkSession, data_dir: str, root: str | None = None) -> wh_plans.Warehouse:
    """The models stored under ``root``, or plans over the export, for jobs that read staging once.

    Nothing is stored, so only the columns a job needs are read and typed.
    """
    if root is not None:
        return wh_plans.stored_warehouse(root, spark)
    return wh_plans.models_from_export(_export(spark, data_dir), DEFAULT_LOAD_TIME)


# --- raw layer -------------------------------------------------------------

def load_raw_postings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace a raw table with the loaded export; log rows written and repair losses."""
    return _load(_export(spark, data_dir), root)


def load_csv_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace a raw table with the records of the CSV files in ``job_csv_files``."""
    from jobmart.sources.csv_files import csv_lines

    return _load(csv_lines(read_table(spark, data_dir, "job_csv_files")), root)


def _load(export: DataFrame, root: str | None) -> DataFrame:
    from pyspark.sql import Observation

    spark = export.sparkSession
    target = f"{root or work_dir(spark, 'raw')}/jobs_raw"
    losses = Observation("repair_losses")
    raw, written = load_raw(raw_plans.jobs_raw(export, DEFAULT_LOAD_TIME, losses=losses), target)
    log.info("raw load: %d rows written to %s; repair: %s", written, target, losses.get)
    return raw


def repair_skill_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export line, both skill columns repaired to JSON text."""
    return raw_plans.repair_skill_literals(_export(spark, data_dir))


def repair_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per skill column, cells present and cells that repair turned into NULL."""
    return raw_plans.repair_loss(_export(spark, data_dir))


def export_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five export lines in file order."""
    return raw_plans.export_head(_export(spark, data_dir))


def cast_failures(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Cells failing the typing casts, written to a quarantine table and read back."""
    raw = raw_plans.raw_with_line_no(_export(spark, data_dir), DEFAULT_LOAD_TIME)
    failures = raw_plans.cast_failures(raw)
    target = f"{root or work_dir(spark, 'quarantine')}/cast_failures"
    failures.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# --- staging, intermediate, marts --------------------------------------------

def stage_postings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Typed, titled postings, one per title, company, posted date and location (lowest id wins)."""
    return _plans(spark, data_dir, root).stg_jobs


def companies_deduped(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Canonical company names with their smallest spelling and posting count; placeholders share one bucket."""
    return _plans(spark, data_dir, root).int_companies_deduped


def locations_deduped(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One corrected country per exact location text: ordered text rules first, then the scraper's country."""
    return _plans(spark, data_dir, root).int_locations_deduped


def job_type_skills(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per posting, skill category and listed skill (trimmed; repeats kept)."""
    return _plans(spark, data_dir, root).int_job_type_skills


def dim_companies(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Company dimension: canonical name, hashed key, display name and posting count."""
    return _plans(spark, data_dir, root).dim_companies


def dim_locations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Location dimension: exact location text, hashed key and corrected country."""
    return _plans(spark, data_dir, root).dim_locations


def dim_skills(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Skill dimension: one row per (skill, category) pair seen, with a hashed key."""
    return _plans(spark, data_dir, root).dim_skills


def dim_job_types(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Junk dimension of observed schedule type and benefit-flag combinations."""
    return _plans(spark, data_dir, root).dim_job_types


def fact_jobs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Posting fact with salaries and nullable company, location and job-type keys."""
    return _models(spark, data_dir, root).fact_jobs


def bridge_job_skills(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Posting-skill link, one row per listed skill element."""
    return _models(spark, data_dir, root).bridge_job_skills


# --- full refresh and checks --------------------------------------------------

def build_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Full refresh into a fresh warehouse folder; returns the 37-row check report.

    The build itself raises :class:`DataQualityError` after writing every
    table when a check fails; this job logs that failure and returns the
    stored report so the failing checks can be inspected.
    """
    export = _export(spark, data_dir)
    accepted = read_table(spark, data_dir, "accepted_values")
    root = root or work_dir(spark, "warehouse")
    try:
        result = wh_plans.build_warehouse(export, accepted, root, DEFAULT_LOAD_TIME)
        return result.report
    except DataQualityError as err:
        log.error("warehouse build under %s failed its checks: %s", root, err)
        return err.report


def run_data_checks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The 37 declared checks over the stored tables of a build; a failed one is logged as an error.

    ``root`` names a warehouse built earlier; without it one is built first.
    """
    if root is None:
        return build_warehouse(spark, data_dir)
    report = wh_plans.run_data_checks(wh_plans.stored_warehouse(root, spark), read_table(spark, data_dir, "accepted_values"))
    try:
        return enforce(report)
    except DataQualityError as err:
        log.error("the warehouse under %s failed its checks: %s", root, err)
        return report


def publish_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the warehouse and publish its relations by layer and name; returns their row counts."""
    return wh_plans.publish_warehouse(_export(spark, data_dir), root or work_dir(spark, "published"), DEFAULT_LOAD_TIME)


def warehouse_build_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added to, removed from and changed in each mart when the delivery joins the export."""
    from jobmart.plans.comparison import compare_marts, with_delivery

    export = _export(spark, data_dir)
    after = with_delivery(export, read_table(spark, data_dir, "job_rescrape"))
    marts = [wh_plans.stored_models(lines, work_dir(spark, "compared"), DEFAULT_LOAD_TIME).tables() for lines in (export, after)]
    return compare_marts(*marts)


# --- profiling -------------------------------------------------------------------

def _profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    from jobmart.plans.profile import export_text

    return export_text(_export(spark, data_dir))


def profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile statistic of the export as (section, name, value) rows."""
    from jobmart.plans.profile import profile_report

    return profile_report(_export(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and, per export column, position, inferred type and non-NULL cells."""
    from jobmart.operators.profiling import profile_schema as op

    return op(_profile_text(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per export column, ranked largest first."""
    from jobmart.operators.profiling import profile_nulls as op

    return op(_profile_text(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that exactly repeat an earlier line."""
    from jobmart.operators.profiling import profile_duplicates as op

    return op(_profile_text(spark, data_dir))


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values of the main categorical export columns."""
    from jobmart.operators.profiling import profile_cardinality as op
    from jobmart.plans.profile import CATEGORICAL_COLUMNS

    return op(_profile_text(spark, data_dir), CATEGORICAL_COLUMNS)


def profile_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines whose posted date is missing or not a valid date-time."""
    from jobmart.functions.grammar import is_valid_timestamp_text
    from jobmart.operators.profiling import profile_invalid_dates as op

    return op(_profile_text(spark, data_dir), "job_posted_date", is_valid_timestamp_text)


def profile_invalid_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill cells present but not a valid list (or dict) literal."""
    from jobmart.plans.profile import invalid_literals

    return invalid_literals(_profile_text(spark, data_dir))


def remote_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of the work-from-home flag text."""
    from jobmart.operators.profiling import value_counts

    df = value_counts(_profile_text(spark, data_dir), "job_work_from_home")
    return df.select("value", df["n_rows"].cast("bigint").alias("n_rows"))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent scraper countries, ties by name."""
    from jobmart.operators.profiling import top_values

    return top_values(_profile_text(spark, data_dir), "job_country", 10)


# --- star schema and lookups -----------------------------------------------------

def star_dim_date(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Calendar attributes of every observed posting date."""
    from jobmart.plans import star

    return star.star_dim_date(_plans(spark, data_dir, root).stg_jobs)


def star_dim_location(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Star-schema location dimension: city, corrected country and remote flag."""
    from jobmart.plans import star

    return star.star_dim_location(_plans(spark, data_dir, root).int_locations_deduped)


def star_dim_job_attributes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Star-schema junk dimension of the three benefit flags."""
    from jobmart.plans import star

    return star.star_dim_job_attributes(_plans(spark, data_dir, root).stg_jobs)


def star_fact_job_postings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Star-schema posting fact: mart keys, attribute and date keys, salaries, job count 1."""
    from jobmart.plans import marts, star

    m = _models(spark, data_dir, root)
    fact = marts.fact_jobs(m.stg_jobs, m.dim_companies, m.dim_locations, m.dim_job_types,
                           carried=[flag for flag, _ in star.ATTRIBUTE_PAIRS])
    return star.star_fact_job_postings(fact, star.star_dim_job_attributes(m.stg_jobs))


def postings_with_all_skills(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Staged postings whose flat skill list holds both python and sql."""
    from jobmart.plans import star

    return star.postings_with_all_skills(_plans(spark, data_dir, root).stg_jobs, ("python", "sql"))


def jobs_requiring_skill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each posting requiring python (any category), once."""
    from jobmart.plans import star

    m = _models(spark, data_dir, root)
    return star.jobs_requiring_skill(m.fact_jobs, m.bridge_job_skills, m.dim_skills, "python")


def skills_of_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Skills of the first posting (smallest raw id) that lists at least one skill."""
    from jobmart.functions.keys import surrogate_key
    from jobmart.plans import star

    m = _models(spark, data_dir, root)
    first = m.int_job_type_skills.filter(F.col("skill").isNotNull()).agg(F.min("raw_id").alias("raw_id"))
    job_id = first.select(surrogate_key("raw_id")).first()[0]
    return star.skills_of_job(m.bridge_job_skills, m.dim_skills, job_id)


def skills_subset_check(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Flat-list skills that a posting's categorised skill map does not list."""
    from jobmart.plans import star

    return star.skills_subset_check(_plans(spark, data_dir, root).stg_jobs)


# --- analytics --------------------------------------------------------------------

def skill_demand_by_title(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per title family and skill: postings requiring it and their share of the family."""
    from jobmart.plans import analytics

    return analytics.skill_demand_by_title(_models(spark, data_dir, root).stg_jobs)


def top_skills_per_title(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The ten most required skills of each title family."""
    from jobmart.plans import analytics

    return analytics.top_skills_per_title(_plans(spark, data_dir, root).stg_jobs, 10)


def salary_by_title(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Yearly salary count, average, minimum and maximum per title family."""
    from jobmart.plans import analytics

    return analytics.salary_by_title(_plans(spark, data_dir, root).stg_jobs)


def median_salary_by_skill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Exact median yearly salary of the postings requiring each skill."""
    from jobmart.plans import analytics

    return analytics.median_salary_by_skill(_plans(spark, data_dir, root).stg_jobs)


def remote_share_by_title(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Share of staged postings per title family that allow work from home."""
    from jobmart.plans import analytics

    return analytics.remote_share_by_title(_plans(spark, data_dir, root).stg_jobs)


def postings_per_country_month(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Postings and average yearly salary per corrected country and posting month."""
    from jobmart.plans import analytics

    m = _models(spark, data_dir, root)
    return analytics.postings_per_country_month(m.fact_jobs, m.dim_locations)


def company_postings_by_month(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Monthly posting counts per company."""
    from jobmart.plans import analytics

    m = _models(spark, data_dir, root)
    return analytics.company_postings_by_month(m.fact_jobs, m.dim_companies)


def skill_pair_cooccurrence(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Postings requiring both skills of each unordered skill pair."""
    from jobmart.plans import analytics

    return analytics.skill_pair_cooccurrence(_plans(spark, data_dir, root).stg_jobs)


def skill_share_by_month(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Monthly share of postings requiring each skill."""
    from jobmart.plans import analytics

    return analytics.skill_share_by_month(_models(spark, data_dir, root).stg_jobs)


def job_board_share(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Share and rank of staged postings per job board."""
    from jobmart.plans import analytics

    return analytics.job_board_share(_plans(spark, data_dir, root).stg_jobs)


def approx_distinct_companies_by_country(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Estimated distinct hiring companies per corrected country (HLL sketches)."""
    from jobmart.plans import analytics

    m = _models(spark, data_dir, root)
    return analytics.approx_distinct_companies_by_country(m.fact_jobs, m.dim_locations)


def approx_salary_quantiles_by_title(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Approximate 25th, 50th and 90th percentile yearly salary per title family."""
    from jobmart.plans import analytics

    return analytics.approx_salary_quantiles_by_title(_plans(spark, data_dir, root).stg_jobs)


def approx_top_skills(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The twenty most required skills with their posting counts."""
    from jobmart.plans import analytics

    return analytics.approx_top_skills(_plans(spark, data_dir, root).stg_jobs, 20)


def skill_cooccurrence_components(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clusters of skills linked by at least 25 shared postings."""
    from jobmart.plans import skill_graph

    return skill_graph.skill_cooccurrence_components(_models(spark, data_dir, root).stg_jobs, 25)


def skill_rank(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """PageRank of skills in the co-occurrence graph weighted by shared postings."""
    from jobmart.plans import skill_graph

    return skill_graph.skill_rank(_models(spark, data_dir, root).stg_jobs)


def near_duplicate_postings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Pairs of staged postings that are the same job posted twice within a day."""
    from jobmart.plans import near_duplicates

    return near_duplicates.near_duplicate_postings(_models(spark, data_dir, root).stg_jobs)


def posting_cube(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Postings by quarter, country and title family with all subtotals, from stored marts.

    ``root`` names a warehouse built earlier; without it the two marts needed are built and stored.
    """
    from jobmart.plans import analytics
    from jobmart.sources.sinks import publish_table

    if root is not None:
        m = wh_plans.stored_warehouse(root, spark)
        return analytics.posting_cube(m.fact_jobs, m.dim_locations)
    m, root = _models(spark, data_dir), work_dir(spark, "marts")
    return analytics.posting_cube(*[publish_table(getattr(m, n), root, "marts", n) for n in ("fact_jobs", "dim_locations")])


def skill_bundles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Sets of skills that at least one in a hundred postings require together."""
    from jobmart.plans import analytics

    return analytics.skill_bundles(_models(spark, data_dir, root).stg_jobs)


# --- individual check families ----------------------------------------------------

def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Repeated non-NULL values in every column the warehouse declares unique."""
    from jobmart.operators.quality import check_unique as op

    tables = _models(spark, data_dir, root).tables()
    parts = []
    for c in wh_plans.WAREHOUSE_CHECKS:
        if c.test == "unique":
            v = op(tables[c.relation], c.column)
            parts.append(v.select(F.lit(c.relation).alias("relation"), F.lit(c.column).alias("column_name"),
                                  F.col(c.column).cast("string").alias("value"),
                                  F.col("n_rows").cast("bigint").alias("n_rows")))
    return _union(parts)


def check_not_null(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """NULL counts of every required column, plus the raw title before staging."""
    from jobmart.operators.quality import Check, quality_report

    checks = [c for c in wh_plans.WAREHOUSE_CHECKS if c.test == "not_null"]
    checks.append(Check("not_null", "jobs_raw", "job_title"))
    report = quality_report(_models(spark, data_dir, root).tables(), checks)
    return report.select("relation", "column_name", F.col("failures").alias("null_rows"))


def check_accepted_values(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Title families and skill categories outside the accepted lists, with counts."""
    from jobmart.operators.quality import check_accepted_values as op

    accepted = read_table(spark, data_dir, "accepted_values")
    tables = _models(spark, data_dir, root).tables()
    parts = []
    for c in wh_plans.WAREHOUSE_CHECKS:
        if c.test == "accepted_values":
            lst = accepted.filter(F.col("column_name") == F.lit(c.accepted_column or c.column))
            v = op(tables[c.relation], c.column, lst)
            parts.append(v.select(F.lit(c.column).alias("column_name"), F.col(c.column).alias("value"),
                                  F.col("n_rows").cast("bigint").alias("n_rows")))
    return _union(parts)


def check_relationships(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fact and bridge keys with no parent row, with the number of child rows holding them."""
    from jobmart.operators.quality import orphan_keys

    tables = _models(spark, data_dir, root).tables()
    parts = []
    for c in wh_plans.WAREHOUSE_CHECKS:
        if c.test == "relationships":
            orphans = orphan_keys(tables[c.relation], c.column, tables[c.parent], c.field)
            parts.append(orphans.select(F.lit(c.relation).alias("relation"), F.lit(c.column).alias("column_name"),
                                        F.col(c.column).cast("string").alias("value"),
                                        F.col("n_rows").cast("bigint").alias("n_rows")))
    return _union(parts)


# --- later deliveries ----------------------------------------------------------------

def merge_rescrape_into_staging(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Staged postings upserted with the rescrape delivery; the merged table replaces the old one."""
    from jobmart.plans import raw as raw_plans_
    from jobmart.plans import rescrape
    from jobmart.plans.staging import stg_jobs

    root = root or work_dir(spark, "merged")
    raw, _ = load_raw(raw_plans_.jobs_raw_with_line_no(_export(spark, data_dir), DEFAULT_LOAD_TIME),
                      f"{root}/raw/jobs_raw")
    stg = stg_jobs(raw, extra=("line_no",))
    merged = rescrape.merge_rescrape_into_staging(stg, read_table(spark, data_dir, "job_rescrape"))
    target = f"{root}/staging/stg_jobs_merged"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def rescrape_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Details that changed between the export and the latest delivery of each re-scraped posting."""
    from jobmart.plans import rescrape

    return rescrape.rescrape_changes(_export(spark, data_dir), read_table(spark, data_dir, "job_rescrape"))


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each posting's details across export and delivery, with the time it was valid."""
    from jobmart.plans.history import posting_history as history
    from jobmart.plans.staging import stg_jobs

    raw = raw_plans.jobs_raw_with_line_no(_export(spark, data_dir), DEFAULT_LOAD_TIME)
    return history(stg_jobs(raw, extra=("line_no",)), read_table(spark, data_dir, "job_rescrape"))


# --- streams over the delivery ---------------------------------------------------------

def _delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from jobmart.streaming.rescrape_stream import read_delivery_stream

    base = data_dir.rstrip("/")
    # Every batch visits all state partitions, so batches are made by size: many small files share one.
    return read_delivery_stream(spark, f"{base}/job_rescrape*.parquet", base_path=base, bytes_per_trigger=1 << 30)


def stream_rescrape_to_raw(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the delivery into an append-only raw table; return the table."""
    from jobmart.streaming.rescrape_stream import drain, stream_to_raw

    root = root or work_dir(spark, "stream-raw")
    drain(stream_to_raw(_delivery_stream(spark, data_dir), f"{root}/raw", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/raw")


def stream_rescrape_latest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the delivery into per-key latest versions; return the current versions."""
    from jobmart.streaming.rescrape_stream import drain, read_latest_versions, start_latest_versions

    root = root or work_dir(spark, "stream-latest")
    drain(start_latest_versions(_delivery_stream(spark, data_dir), f"{root}/log", f"{root}/_checkpoint"))
    return read_latest_versions(spark, f"{root}/log")


def stream_daily_posting_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the delivery into per-line earliest deliveries; return daily counts."""
    from jobmart.streaming.rescrape_stream import drain, read_daily_counts, start_daily_counts

    root = root or work_dir(spark, "stream-daily")
    drain(start_daily_counts(_delivery_stream(spark, data_dir), f"{root}/log", f"{root}/_checkpoint"))
    return read_daily_counts(spark, f"{root}/log")


def resume_raw_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the export file by file into a resumable raw table; return the finished table."""
    from jobmart.sources.resumable import resume_raw_load as load

    return load(_export(spark, data_dir), f"{root or work_dir(spark, 'resumable')}/jobs_raw", DEFAULT_LOAD_TIME)


# --- learned fill-ins -------------------------------------------------------------------

def title_family_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A title family for titled export lines whose family is missing or not accepted."""
    from jobmart.plans.learning import title_family_model

    lines = raw_plans.nulled_export(_export(spark, data_dir))
    accepted = read_table(spark, data_dir, "accepted_values")
    return title_family_model(lines, accepted).predictions


def country_from_location_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """A proposed country for locations whose corrected country falls back to the scraper."""
    from jobmart.plans.learning import country_model

    return country_model(_plans(spark, data_dir, root).stg_jobs).predictions


def salary_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Predicted yearly salary for staged postings that have none."""
    from jobmart.plans.learning import salary_model as fit

    m = _models(spark, data_dir, root)
    return fit(m.stg_jobs, m.dim_locations).predictions


def merge_rescrape_into_fact(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the rescrape delivery into a stored warehouse; returns its posting fact.

    ``root`` names a warehouse built earlier, of which only the touched parts
    are rewritten; without it one is built first.
    """
    from jobmart.plans.incremental import merge_into_warehouse

    if root is None:
        root = work_dir(spark, "incremental")
        build_warehouse(spark, data_dir, root)
    updated, inserted = merge_into_warehouse(spark, root, read_table(spark, data_dir, "job_rescrape"))
    log.info("merged delivery: %d postings updated, %d inserted", updated, inserted)
    return wh_plans.stored_warehouse(root, spark).fact_jobs


# --- review reports ---------------------------------------------------------------------

def company_name_variants(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each canonical company's original spellings and their staged posting counts."""
    from jobmart.plans.audits import company_name_variants as report

    return report(_plans(spark, data_dir, root).stg_jobs)


def unmerged_company_spellings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Canonical company names one character apart, with their posting counts."""
    from jobmart.plans.audits import unmerged_company_spellings as report

    return report(_plans(spark, data_dir, root).dim_companies)


def location_country_conflicts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Locations where the corrected country overrides the scraper's country."""
    from jobmart.plans.audits import location_country_conflicts as report

    return report(_plans(spark, data_dir, root).stg_jobs)


def skill_demand_by_country(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per corrected country and skill: postings requiring it and their share of the country."""
    from jobmart.plans import analytics

    m = _models(spark, data_dir, root)
    return analytics.skill_demand_by_country(m.stg_jobs, m.dim_locations)
