"""The job-posting warehouse: model graph, full refresh and its declared checks."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.operators.quality import Check, enforce, quality_report
from jobmart.plans.intermediate import int_companies_deduped, int_job_type_skills, int_locations_deduped
from jobmart.plans.marts import (
    bridge_job_skills,
    dim_companies,
    dim_job_types,
    dim_locations,
    dim_skills,
    fact_jobs,
)
from jobmart.plans.raw import jobs_raw
from jobmart.plans.staging import stg_jobs
from jobmart.sources.ranges import lies_in_ranges, read_ranges, write_ranges
from jobmart.sources.sinks import load_raw, publish_named_table, publish_table, publish_view

# Load time used when a caller wants reproducible tables and gives none.
DEFAULT_LOAD_TIME = "2024-01-01 00:00:00"

# The accepted title families, in their declared order.
ACCEPTED_TITLE_FAMILIES: tuple[str, ...] = (
    "Data Analyst",
    "Data Engineer",
    "Data Scientist",
    "Business Analyst",
    "Software Engineer",
    "Senior Data Engineer",
    "Senior Data Scientist",
    "Senior Data Analyst",
    "Machine Learning Engineer",
    "Cloud Engineer",
)

# The accepted skill categories, in their declared order.
ACCEPTED_SKILL_CATEGORIES: tuple[str, ...] = (
    "programming",
    "analyst_tools",
    "cloud",
    "libraries",
    "other",
    "databases",
    "os",
    "webframeworks",
    "async",
    "sync",
)


def default_accepted_values(spark) -> DataFrame:
    """The accepted-values table (column_name, value, position) for the default lists."""
    rows = [("job_title_short", v, i) for i, v in enumerate(ACCEPTED_TITLE_FAMILIES, start=1)]
    rows += [("skill_category", v, i) for i, v in enumerate(ACCEPTED_SKILL_CATEGORIES, start=1)]
    return spark.createDataFrame(rows, "column_name string, value string, position int")

MART_NAMES = (
    "dim_companies",
    "dim_locations",
    "dim_skills",
    "dim_job_types",
    "fact_jobs",
    "bridge_job_skills",
)

# Marts with a row per posting or more, stored in ranges of posting ids.
RANGED_MARTS = ("fact_jobs", "bridge_job_skills")

# The warehouse's declared checks: 9 unique, 21 not-null, 2 accepted-values, 5 relationships.
WAREHOUSE_CHECKS: tuple[Check, ...] = (
    Check("unique", "jobs_raw", "id"),
    Check("not_null", "jobs_raw", "id"),
    Check("unique", "stg_jobs", "raw_id"),
    Check("not_null", "stg_jobs", "raw_id"),
    Check("not_null", "stg_jobs", "job_title"),
    Check("not_null", "stg_jobs", "job_title_short"),
    Check("accepted_values", "stg_jobs", "job_title_short", accepted_column="job_title_short"),
    Check("unique", "int_companies_deduped", "company_name_clean"),
    Check("not_null", "int_companies_deduped", "company_name_clean"),
    Check("unique", "int_locations_deduped", "job_location"),
    Check("not_null", "int_locations_deduped", "job_location"),
    Check("not_null", "int_job_type_skills", "skill"),
    Check("not_null", "int_job_type_skills", "skill_category"),
    Check("not_null", "int_job_type_skills", "raw_id"),
    Check("unique", "dim_companies", "company_id"),
    Check("not_null", "dim_companies", "company_id"),
    Check("not_null", "dim_companies", "company_name"),
    Check("unique", "dim_locations", "location_id"),
    Check("not_null", "dim_locations", "location_id"),
    Check("not_null", "dim_locations", "job_location"),
    Check("unique", "dim_skills", "skill_id"),
    Check("not_null", "dim_skills", "skill_id"),
    Check("not_null", "dim_skills", "skill"),
    Check("not_null", "dim_skills", "skill_category"),
    Check("accepted_values", "dim_skills", "skill_category", accepted_column="skill_category"),
    Check("unique", "dim_job_types", "job_type_id"),
    Check("not_null", "dim_job_types", "job_type_id"),
    Check("unique", "fact_jobs", "job_id"),
    Check("not_null", "fact_jobs", "job_id"),
    Check("not_null", "fact_jobs", "raw_id"),
    Check("relationships", "fact_jobs", "company_id", parent="dim_companies", field="company_id"),
    Check("relationships", "fact_jobs", "location_id", parent="dim_locations", field="location_id"),
    Check("relationships", "fact_jobs", "job_type_id", parent="dim_job_types", field="job_type_id"),
    Check("not_null", "bridge_job_skills", "job_id"),
    Check("not_null", "bridge_job_skills", "skill_id"),
    Check("relationships", "bridge_job_skills", "job_id", parent="fact_jobs", field="job_id"),
    Check("relationships", "bridge_job_skills", "skill_id", parent="dim_skills", field="skill_id"),
)


@dataclass
class Warehouse:
    """All models of one build, as DataFrames (lazy plans or read-back tables)."""

    jobs_raw: DataFrame
    stg_jobs: DataFrame
    int_companies_deduped: DataFrame
    int_locations_deduped: DataFrame
    int_job_type_skills: DataFrame
    dim_companies: DataFrame
    dim_locations: DataFrame
    dim_skills: DataFrame
    dim_job_types: DataFrame
    fact_jobs: DataFrame
    bridge_job_skills: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(self.__dict__)


def model_graph(raw: DataFrame) -> Warehouse:
    """Every model as a lazy plan over ``raw`` (nothing runs until an action)."""
    return model_graph_from_staging(raw, stg_jobs(raw))


def models_from_export(export: DataFrame, at: dt.datetime | str | None = DEFAULT_LOAD_TIME) -> Warehouse:
    """Lazy model graph straight from an export (nothing is stored).

    Every branch that reads staging recomputes it; prefer
    :func:`stored_models` when more than one model is needed.
    """
    return model_graph(jobs_raw(export, at))


def stored_models(export: DataFrame, root: str, at: dt.datetime | str | None = DEFAULT_LOAD_TIME) -> Warehouse:
    """Model graph over a staging table stored once under ``root``.

    Staging (literal repair, typing and the dedup shuffle) is computed once
    and written; every downstream model reads the stored copy, so a plan with
    several branches does not repeat it and a lost executor recomputes from
    the files. The raw model stays a lazy plan: readers of its ids or titles
    prune the repair away.
    """
    raw = jobs_raw(export, at)
    stg = publish_table(stg_jobs(raw), root, "staging", "stg_jobs")
    return model_graph_from_staging(raw, stg)


def model_graph_from_staging(raw: DataFrame, stg: DataFrame) -> Warehouse:
    """Every model downstream of a given staging table (lazy)."""
    companies = int_companies_deduped(stg)
    locations = int_locations_deduped(stg)
    skills = int_job_type_skills(stg)
    d_companies = dim_companies(companies)
    d_locations = dim_locations(locations)
    d_skills = dim_skills(skills)
    d_job_types = dim_job_types(stg)
    fact = fact_jobs(stg, d_companies, d_locations, d_job_types)
    bridge = bridge_job_skills(skills, fact, d_skills)
    return Warehouse(raw, stg, companies, locations, skills, d_companies, d_locations, d_skills,
                     d_job_types, fact, bridge)


@dataclass
class BuildResult:
    warehouse: Warehouse
    rows_loaded: int
    report: DataFrame
    root: str


def build_warehouse(export: DataFrame, accepted: DataFrame, root: str,
                    at: dt.datetime | str | None = None, fail_on_error: bool = True) -> BuildResult:
    """Full refresh under ``root``: load raw, build every model, run and enforce the checks.

    * The raw table is written once and read back, so the (Python-assisted)
      literal repair and the row numbering run once, not once per model.
    * Staging and the intermediate models are published as views; the
      staging view is written as a table too (``staging/stg_jobs``) so all
      six marts read one stored copy instead of recomputing it.
    * The six marts replace earlier versions (dimensions and bridge as
      concurrent jobs, then the fact); staging, fact and bridge are stored in
      ranges of posting ids, which lets a later delivery rewrite few files.
      The fact is clustered by posting date and the bridge by job id within
      each file, so date-filtered and per-job reads skip row groups. The checks then read the stored
      tables. A failed check raises :class:`DataQualityError` after the tables
      are written and the report is stored (``checks/report``).
    """
    raw_plan = jobs_raw(export, at)
    raw, rows_loaded = load_raw(raw_plan, f"{root.rstrip('/')}/raw/jobs_raw")

    stg = write_ranges(stg_jobs(raw), root, "staging", "stg_jobs", in_place=lies_in_ranges(raw, "id"))
    publish_view(stg, "staging", "stg_jobs")
    companies = publish_view(int_companies_deduped(stg), "intermediate", "int_companies_deduped")
    locations = publish_view(int_locations_deduped(stg), "intermediate", "int_locations_deduped")
    skills = publish_view(int_job_type_skills(stg), "intermediate", "int_job_type_skills")

    # The dimensions and the bridge do not read each other: their writes run
    # as concurrent Spark jobs. The fact reads two dimensions, so it follows.
    independent = {
        "dim_companies": dim_companies(companies),
        "dim_locations": dim_locations(locations),
        "dim_skills": dim_skills(skills),
        "dim_job_types": dim_job_types(stg),
    }
    with ThreadPoolExecutor(max_workers=len(independent) + 1) as pool:
        linked = pool.submit(write_ranges, bridge_job_skills(skills, carried=["raw_id"]), root, "marts", "bridge_job_skills",
                             ("job_id",), keep_id=False)
        futures = {n: pool.submit(publish_table, df, root, "marts", n) for n, df in independent.items()}
        stored = {n: f.result() for n, f in futures.items()}
        bridge = linked.result()
    d_companies, d_locations = stored["dim_companies"], stored["dim_locations"]
    d_skills, d_job_types = stored["dim_skills"], stored["dim_job_types"]
    fact = write_ranges(fact_jobs(stg, d_companies, d_locations, d_job_types), root, "marts", "fact_jobs",
                        cluster_by=("job_posted_date",), in_place=lies_in_ranges(stg))

    wh = Warehouse(raw, stg, companies, locations, skills, d_companies, d_locations, d_skills,
                   d_job_types, fact, bridge)
    report = publish_table(quality_report(wh.tables(), WAREHOUSE_CHECKS, accepted), root, "checks", "report")
    result = BuildResult(wh, rows_loaded, report, root)
    if fail_on_error:
        enforce(report)
    return result


def build_warehouse_from_csv(spark, csv_path: str, root: str, at: dt.datetime | str | None = None,
                             accepted: DataFrame | None = None, multi_line: bool = True,
                             fail_on_error: bool = True) -> BuildResult:
    """Full refresh from headed CSV export files (read as text, numbered in file order)."""
    from jobmart.sources.files import read_csv_text

    export = read_csv_text(spark, csv_path, multi_line=multi_line)
    accepted = default_accepted_values(spark) if accepted is None else accepted
    return build_warehouse(export, accepted, root, at, fail_on_error)


def publish_warehouse(export: DataFrame, root: str, at: dt.datetime | str | None = None) -> DataFrame:
    """Build every relation and make it readable in SQL as ``{layer}_{relation}``; one row per relation.

    The raw table and the marts are stored under ``root`` and registered as
    tables, replacing earlier ones; the others are views over stored staging.
    """
    raw = publish_named_table(jobs_raw(export, at), root, "raw", "jobs_raw")
    stg = publish_table(stg_jobs(raw), root, "staging", "stg_jobs")
    models = model_graph_from_staging(raw, stg).tables()
    published = [("raw", "jobs_raw", "table")]
    for name in ("stg_jobs", "int_companies_deduped", "int_locations_deduped", "int_job_type_skills"):
        layer = "staging" if name == "stg_jobs" else "intermediate"
        publish_view(models[name], layer, name)
        published.append((layer, name, "view"))
    for name in MART_NAMES:
        publish_named_table(models[name], root, "marts", name)
        published.append(("marts", name, "table"))
    counts = [export.sparkSession.table(f"{layer}_{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "n_rows")
        for layer, name, kind in published]
    return reduce(DataFrame.unionByName, counts)


def run_data_checks(wh: Warehouse, accepted: DataFrame) -> DataFrame:
    """The 37-check report over a warehouse's tables (no enforcement)."""
    return quality_report(wh.tables(), WAREHOUSE_CHECKS, accepted)


def stored_warehouse(root: str, spark) -> Warehouse:
    """Re-open the tables a previous :func:`build_warehouse` wrote under ``root``."""
    def rd(layer, name):
        return spark.read.parquet(f"{root.rstrip('/')}/{layer}/{name}")

    stg = read_ranges(spark, root, "staging", "stg_jobs")
    marts = [(read_ranges(spark, root, "marts", n) if n in RANGED_MARTS else rd("marts", n)) for n in MART_NAMES]
    return Warehouse(rd("raw", "jobs_raw"), stg, int_companies_deduped(stg), int_locations_deduped(stg),
                     int_job_type_skills(stg), *marts)


__all__ = [
    "DEFAULT_LOAD_TIME",
    "WAREHOUSE_CHECKS",
    "BuildResult",
    "Warehouse",
    "build_warehouse",
    "model_graph",
    "models_from_export",
    "run_data_checks",
    "stored_warehouse",
]
