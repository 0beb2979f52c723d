"""Operators over semi-structured columns: literal repair, typing and explodes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.functions.literals import (
    literal_to_json_udf,
    canonical_map_json,
    plain_dict_map,
    plain_list_json,
)


def repair_literal_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rewrite each column of Python-style literals as canonical JSON text, independently.

    Empty, ``nan`` and corrupt cells become NULL; a corrupt cell never affects
    another column of its row and never fails the job.

    Three projections, so every cell is parsed once: plain dicts are parsed
    to maps; the JVM fast path produces JSON for plain lists and dicts; only
    cells it leaves NULL are passed (others masked to NULL) to the Arrow UDF.
    Catalyst keeps the projections apart because the parses are not cheap to
    repeat.
    """
    targets = [c for c in df.columns if c in set(columns)]
    parsed = df.select(
        "*", *[plain_dict_map(F.col(c)).alias(f"__map_{c}") for c in targets]
    )
    fast = parsed.select(
        *df.columns,
        *[
            F.coalesce(plain_list_json(F.col(c)), canonical_map_json(F.col(f"__map_{c}"))).alias(f"__fast_{c}")
            for c in targets
        ],
    )
    repaired = {
        c: F.coalesce(F.col(f"__fast_{c}"), literal_to_json_udf(F.when(F.col(f"__fast_{c}").isNull(), F.col(c))))
        for c in targets
    }
    return fast.select(*[repaired[c].alias(c) if c in repaired else F.col(c) for c in df.columns])


def repair_loss_report(before: DataFrame, after: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Per column: cells present before repair, and those among them repair turned into NULL.

    ``before`` and ``after`` are the same rows (joined on ``key``) before and after
    :func:`repair_literal_columns`. When both come from one scan, pass the same
    frame twice with the repaired columns side by side instead (see
    :func:`repair_loss_counts`).
    """
    joined = before.select(key, *[F.col(c).alias(f"{c}__before") for c in columns]).join(
        after.select(key, *[F.col(c).alias(f"{c}__after") for c in columns]), key
    )
    return repair_loss_counts(joined, {c: (f"{c}__before", f"{c}__after") for c in columns})


def repair_loss_counts(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """One aggregate pass: ``pairs`` maps a column name to its (before, after) columns."""
    aggs = []
    for name, (b, a) in pairs.items():
        aggs.append(F.count(b).alias(f"{name}__present"))
        aggs.append(F.count_if(F.col(b).isNotNull() & F.col(a).isNull()).alias(f"{name}__lost"))
    totals = df.agg(*aggs)
    stack = ", ".join(
        f"'{name}', `{name}__present`, `{name}__lost`" for name in pairs
    )
    return totals.selectExpr(
        f"stack({len(pairs)}, {stack}) as (column_name, cells_present, cells_lost)"
    ).select(
        "column_name",
        F.col("cells_present").cast("bigint").alias("cells_present"),
        F.col("cells_lost").cast("bigint").alias("cells_lost"),
    )


def default_empty_collections(df: DataFrame, schemas: Mapping[str, T.DataType]) -> DataFrame:
    """Type JSON text columns; NULL becomes an empty collection, wrong shapes become NULL."""
    def typed(c: str, dtype: T.DataType):
        empty = "{}" if isinstance(dtype, T.MapType) or isinstance(dtype, T.StructType) else "[]"
        return F.from_json(F.coalesce(F.col(c), F.lit(empty)), dtype).alias(c)

    return df.select(*[typed(c, schemas[c]) if c in schemas else F.col(c) for c in df.columns])


def explode_map(df: DataFrame, column: str, key: str, value: str) -> DataFrame:
    """One row per map entry; empty and NULL maps give no rows (inner explode)."""
    others = [c for c in df.columns if c != column]
    return df.filter(F.size(column) > 0).select(*others, F.explode(column).alias(key, value))


def explode_array(df: DataFrame, column: str, alias: str, trim: bool = True) -> DataFrame:
    """One row per array element, outer spaces trimmed, repeats kept; empty arrays give none."""
    others = [c for c in df.columns if c != column]
    element = F.explode(column).alias(alias)
    out = df.filter(F.size(column) > 0).select(*others, element)
    return out.withColumn(alias, F.trim(alias)) if trim else out


def filter_contains_all(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose array column contains every one of ``values`` (exact comparison)."""
    wanted = F.array(*[F.lit(v) for v in values]).cast("array<string>")
    return df.filter(F.size(F.array_except(wanted, F.col(column))) == 0)
