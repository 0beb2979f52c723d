"""Declarative data checks.

Each check returns its violations as a DataFrame; a check passes when that is
empty. :func:`quality_report` turns many checks into one small report computed
in a single Spark job, and :func:`enforce` fails the run after reporting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value: counted before any join, so frequent values reach it as one row."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value found in more than one row, with its row count."""
    return _value_counts(df, column).filter(F.col("n_rows") > 1)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, accepted: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per non-NULL value outside ``accepted`` (exact comparison), with its row count.

    ``accepted`` is a reference table; the anti join is planned by Spark from
    its size (a broadcast for a short list).
    """
    allowed = accepted.select(F.col(value_col).alias("__accepted"))
    return _value_counts(df, column).join(allowed, F.col(column) == F.col("__accepted"), "left_anti")


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias("__parent_key")).filter(F.col("__parent_key").isNotNull())
    return child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One row per non-NULL key of ``child`` without a parent row, with its number of child rows."""
    return check_relationships(_value_counts(child, column), column, parent, field)


@dataclass(frozen=True)
class Check:
    """One declared check on ``relation.column``.

    ``test`` is ``unique``, ``not_null``, ``accepted_values`` or
    ``relationships``; ``accepted`` is the list table for the third and
    ``parent``/``field`` name the parent for the fourth.
    """

    test: str
    relation: str
    column: str
    accepted_column: str | None = None
    parent: str | None = None
    field: str | None = None

    @property
    def name(self) -> str:
        return f"{self.test}_{self.relation}_{self.column}"


def failure_count(check: Check, tables: dict[str, DataFrame], accepted: DataFrame | None) -> DataFrame:
    """A one-row frame with the check's failure count (as the report defines it)."""
    df = tables[check.relation]
    if check.test == "unique":
        n = check_unique(df, check.column).agg(F.count(F.lit(1)).alias("failures"))
    elif check.test == "not_null":
        n = df.agg(F.count_if(F.col(check.column).isNull()).alias("failures"))
    elif check.test == "accepted_values":
        if accepted is None:
            raise ValueError(f"{check.name} needs the accepted values table")
        lst = accepted.filter(F.col("column_name") == F.lit(check.accepted_column or check.column))
        n = check_accepted_values(df, check.column, lst).agg(F.count(F.lit(1)).alias("failures"))
    elif check.test == "relationships":
        parent = tables[check.parent]
        n = orphan_keys(df, check.column, parent, check.field).agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("failures"))
    else:
        raise ValueError(f"unknown test {check.test!r}")
    return n.select(
        F.lit(check.name).alias("check_name"),
        F.lit(check.relation).alias("relation"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.test).alias("test"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def quality_report(tables: dict[str, DataFrame], checks: Sequence[Check], accepted: DataFrame | None = None) -> DataFrame:
    """One row per check: failures and passed. All checks run as one Spark job.

    Not-null checks of one relation share a single aggregate pass.
    """
    parts: list[DataFrame] = []
    not_null: dict[str, list[Check]] = {}
    for check in checks:
        if check.test == "not_null":
            not_null.setdefault(check.relation, []).append(check)
        else:
            parts.append(failure_count(check, tables, accepted))
    for relation, group in not_null.items():
        counts = tables[relation].agg(
            *[F.count_if(F.col(c.column).isNull()).alias(f"__{i}") for i, c in enumerate(group)]
        )
        stack = ", ".join(
            f"'{c.name}', '{c.relation}', '{c.column}', 'not_null', `__{i}`" for i, c in enumerate(group)
        )
        parts.append(
            counts.selectExpr(f"stack({len(group)}, {stack}) as (check_name, relation, column_name, test, failures)")
            .withColumn("failures", F.col("failures").cast("bigint"))
        )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


class DataQualityError(RuntimeError):
    """Raised after reporting when at least one check failed; carries the report."""

    def __init__(self, failed: list[str], report: DataFrame):
        super().__init__(f"{len(failed)} data check(s) failed: {', '.join(failed)}")
        self.failed = failed
        self.report = report


def enforce(report: DataFrame) -> DataFrame:
    """Return the report if every check passed; else raise :class:`DataQualityError`.

    Only the failing check names (at most one row per check) reach the driver.
    """
    failed = [r["check_name"] for r in report.filter(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise DataQualityError(sorted(failed), report)
    return report
