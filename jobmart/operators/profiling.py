"""Distributed profiling of a table: each operator returns a small result table.

Every statistic is an aggregate that Spark computes with partial (map-side)
aggregation; several statistics over one table share one pass where possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _stack(totals: DataFrame, names: Sequence[str], value_alias: str, prefix: str) -> DataFrame:
    stack = ", ".join(f"'{c}', `{prefix}{i}`" for i, c in enumerate(names))
    return totals.selectExpr(f"stack({len(names)}, {stack}) as (column_name, {value_alias})")


def infer_type(c: Column) -> Column:
    """Name of the narrowest type all non-NULL texts of a column fit (an aggregate)."""
    def all_fit(pattern: str) -> Column:
        return F.coalesce(F.bool_and(F.when(c.isNotNull(), c.rlike(pattern))), F.lit(False))

    return (
        F.when(F.count(c) == 0, F.lit("null"))
        .when(all_fit(r"^[+-]?\d{1,18}\z"), F.lit("bigint"))
        .when(all_fit(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), F.lit("double"))
        .when(all_fit(r"(?i)^(true|false)\z"), F.lit("boolean"))
        .when(all_fit(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?\z"), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: position from 1, data type, non-NULL cells and the table's row count.

    String columns report the narrowest type their values fit (bigint,
    double, boolean, timestamp, else string); typed columns report their type.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count(F.col(f.name)).alias(f"__nn{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(infer_type(F.col(f.name)).alias(f"__ty{i}"))
        else:
            aggs.append(F.lit(f.dataType.simpleString()).alias(f"__ty{i}"))
    totals = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {i + 1}, `__ty{i}`, `__nn{i}`" for i, c in enumerate(names))
    return totals.selectExpr(
        f"stack({len(names)}, {stack}) as (column_name, position, data_type, non_null)", "__rows as n_rows"
    ).select(
        "column_name",
        F.col("position").cast("int").alias("position"),
        "data_type",
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def profile_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL cells per column, ranked largest first (ties by column name)."""
    names = list(columns) if columns is not None else df.columns
    totals = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(names)])
    counts = _stack(totals, names, "null_count", "__n").select(
        "column_name", F.col("null_count").cast("bigint").alias("null_count")
    )
    # At most one row per column: a single-partition window is bounded by the schema.
    rank = F.row_number().over(Window.orderBy(F.col("null_count").desc(), F.col("column_name").asc()))
    return counts.withColumn("rank", rank.cast("int"))


def profile_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows that exactly repeat an earlier row (NULLs equal): rows minus distinct rows."""
    names = list(columns) if columns is not None else df.columns
    groups = df.groupBy(*names).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def profile_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct non-NULL values per column."""
    totals = df.agg(*[F.count_distinct(F.col(c)).alias(f"__d{i}") for i, c in enumerate(columns)])
    return _stack(totals, list(columns), "distinct_values", "__d").select(
        "column_name", F.col("distinct_values").cast("bigint").alias("distinct_values")
    )


def profile_invalid_dates(df: DataFrame, column: str, is_valid=None) -> DataFrame:
    """Rows whose ``column`` is NULL or fails ``is_valid`` (a Column predicate).

    The default predicate accepts a real calendar date with an optional time.
    """
    if is_valid is None:
        from jobmart.functions.grammar import is_valid_timestamp_text as is_valid
    c = F.col(column)
    bad = c.isNull() | ~is_valid(c)
    return df.agg(F.count_if(bad).cast("bigint").alias("invalid_dates"))


def profile_invalid_literals(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Per column: non-NULL cells that are not one valid literal of the expected kind.

    ``kinds`` maps a column to the name of a Python type, such as ``"list"``.
    One aggregate pass.
    """
    from jobmart.functions.literals import literal_kind

    cols = list(kinds)
    staged = df.select(*cols, *[literal_kind(F.col(c)).alias(f"__kind_{c}") for c in cols])
    aggs = [F.count_if(F.col(c).isNotNull() & ~F.col(f"__kind_{c}").eqNullSafe(kinds[c])).cast("bigint").alias(c)
            for c in cols]
    totals = staged.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return totals.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, invalid_cells)")


def value_frequencies(df: DataFrame) -> DataFrame:
    """How often each value occurs in each text column: column_name, value (NULL too), n_rows.

    One pass over the table; whatever depends on single columns alone follows
    from the result without reading the table again.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in df.columns])
    return df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def value_counts(df: DataFrame, column: str, value_alias: str = "value") -> DataFrame:
    """Frequency table of the non-NULL values of ``column``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(value_alias))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values, ties by value: rank, value, n_rows.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and one small
    merge, never a global sort.
    """
    counts = value_counts(df, column, column)
    top = counts.orderBy(F.col("n_rows").desc(), F.col(column).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col(column).asc()))
    return top.select(rank.cast("int").alias("rank"), column, F.col("n_rows").cast("bigint").alias("n_rows"))


def sample_head(df: DataFrame, order: str | Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n, not a sort of everything)."""
    cols = [order] if isinstance(order, str) else list(order)
    return df.orderBy(*cols).limit(n)
