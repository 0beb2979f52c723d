"""Profile of a raw posting export: shape, types, missing values, duplicates,
cardinalities, invalid dates and literals, samples and top values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.grammar import is_valid_timestamp_text
from jobmart.functions.literals import literal_kind
from jobmart.operators.partitioning import spread_for_cpu
from jobmart.operators.profiling import (
    infer_type,
    profile_duplicates,
    profile_invalid_literals,
    sample_head,
    value_frequencies,
)
from jobmart.plans.raw import nulled_export
from jobmart.schemas import EXPORT_TEXT_COLUMNS, LITERAL_COLUMNS
from jobmart.sources.sinks import publish_table, work_dir

CATEGORICAL_COLUMNS = ("job_title_short", "company_name", "job_country", "job_schedule_type")
SALARY_COLUMNS = ("salary_rate", "salary_year_avg", "salary_hour_avg")
# The Python type each literal column is meant to hold.
LITERAL_KINDS = {"job_skills": "list", "job_type_skills": "dict"}


def export_text(export: DataFrame) -> DataFrame:
    """The 17 text columns, missing tokens as NULL (what every profile reads)."""
    return nulled_export(export, keep=()).select(*EXPORT_TEXT_COLUMNS)


def invalid_literals(text: DataFrame) -> DataFrame:
    """Per skill column: present cells that are not a valid list (job_skills) or dict literal."""
    return profile_invalid_literals(spread_for_cpu(text), LITERAL_KINDS)


def _per_column(frequencies: DataFrame) -> DataFrame:
    """Every statistic of single columns, from how often each value occurs (long form: section, name, value)."""
    value, n, name = F.col("value"), F.col("n_rows"), F.col("column_name")
    kind_of = F.create_map(*[F.lit(x) for pair in LITERAL_KINDS.items() for x in pair])
    of_literal = F.when(name.isin(*LITERAL_COLUMNS), value)
    # A column of an export without rows still has its statistics.
    none = frequencies.sparkSession.createDataFrame([(c, None, 0) for c in EXPORT_TEXT_COLUMNS], frequencies.schema)
    known = spread_for_cpu(frequencies).unionByName(none).withColumn("kind", literal_kind(of_literal))
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("string")
    totals = known.groupBy("column_name").agg(
        F.sum("n_rows").cast("string").alias("rows"), infer_type(value).alias("type"), rows(value.isNotNull()).alias("non_null"),
        rows(value.isNull()).alias("nulls"), F.count(value).cast("string").alias("cardinality"),
        rows(value.isNull() | ~is_valid_timestamp_text(value)).alias("invalid_dates"),
        rows(value.isNotNull() & ~F.col("kind").eqNullSafe(kind_of[name])).alias("invalid_literals"))
    reported = {"type": EXPORT_TEXT_COLUMNS, "non_null": EXPORT_TEXT_COLUMNS, "nulls": EXPORT_TEXT_COLUMNS, "salary_nulls": SALARY_COLUMNS,
                "cardinality": CATEGORICAL_COLUMNS, "invalid_dates": ("job_posted_date",), "invalid_literals": LITERAL_COLUMNS}
    entries = [F.when(name == EXPORT_TEXT_COLUMNS[0], F.struct(F.lit("shape").alias("section"), F.lit("rows").alias("name"), F.col("rows").alias("value")))]
    for section, columns in reported.items():
        found = F.col("nulls" if section == "salary_nulls" else section)
        entries.append(F.when(name.isin(*columns), F.struct(F.lit(section).alias("section"), name.alias("name"), found.alias("value"))))
    return totals.select(F.inline(F.array_compact(F.array(*entries))))


def profile_report(export: DataFrame) -> DataFrame:
    """All profile statistics as one long table: section, name, value (text).

    One scan counts how often each value occurs in each column, and nearly everything follows from
    these counts; each different skill literal is parsed once. Only exact duplicates and
    the sample in file order read the export again.
    """
    text = export_text(export)
    frequencies = publish_table(value_frequencies(text), work_dir(export.sparkSession, "profile"), "profile", "frequencies",
                                cluster_by=("column_name",))
    of_column = lambda c: frequencies.filter((F.col("column_name") == c) & F.col("value").isNotNull())

    def rows(df: DataFrame, section: str, name: F.Column, value: F.Column) -> DataFrame:
        return df.select(F.lit(section).alias("section"), name.cast("string").alias("name"),
                         value.cast("string").alias("value"))

    countries = of_column("job_country").orderBy(F.desc("n_rows"), "value").limit(10)
    parts = [
        _per_column(frequencies),
        rows(profile_duplicates(text), "duplicates", F.lit("duplicate_rows"), F.col("duplicate_rows")),
        rows(countries, "top_countries", F.col("value"), F.col("n_rows")),
        rows(of_column("job_work_from_home"), "remote_flag", F.col("value"), F.col("n_rows")),
        rows(sample_head(nulled_export(export), "line_no", 5), "sample",
             F.col("line_no"), F.to_json(F.struct(*EXPORT_TEXT_COLUMNS))),
    ]
    return reduce(DataFrame.unionByName, parts)
