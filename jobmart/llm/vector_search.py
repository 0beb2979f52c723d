"""Exact top-k search by inner product, with early pruning.

Vectors are laid out by dimension. A query's dimensions are visited in blocks,
the heaviest first, and every candidate's partial product is bounded by what
the remaining dimensions can still add (the product of both remaining norms).
Candidates that can no longer reach the k-th best are dropped and the survivors
compacted before the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16
STRIPE_ROWS = 16_384
QUERY_STRIPE_ROWS = 4_096


def top_of_stripe(query: np.ndarray, columns: np.ndarray, ids: np.ndarray, own: int, k: int,
                  block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates for one query, ties to the smaller id.

    ``columns`` holds one row per dimension and one column per candidate, all
    integers, so sums are exact; only the bounds are rounded, and upwards.
    """
    heaviest = np.argsort(-np.abs(query), kind="stable")
    alive = np.flatnonzero(ids != own)
    partial = np.zeros(len(alive), np.int64)
    left = (columns.astype(float) ** 2).sum(axis=0)[alive] if len(query) > block else None
    for start in range(0, len(query), block):
        dims = heaviest[start:start + block]
        part = columns[dims] if len(alive) == columns.shape[1] else columns[np.ix_(dims, alive)]
        partial = partial + query[dims] @ part
        rest = query[heaviest[start + block:]].astype(float)
        if not len(rest) or len(alive) <= k:
            continue
        left = left - (part.astype(float) ** 2).sum(axis=0)
        reach = np.sqrt((rest @ rest) * np.maximum(left, 0)) * (1 + 1e-9) + 1
        least = np.partition(partial - reach, -k)[-k]
        keep = partial + reach >= least
        alive, partial, left = alive[keep], partial[keep], left[keep]
    best = np.lexsort((ids[alive], -partial))[:k]
    return ids[alive[best]], partial[best]


def _matrix(vectors: pa.ChunkedArray, rows: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def search(vectors: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 1024, stripe_rows: int = STRIPE_ROWS) -> DataFrame:
    """The k vectors with the highest integer inner product for each row matching ``is_query``.

    Components count as ``floor(scale * x)``. Returns ``query_id``, ``rank``
    from 1, the neighbour's id and ``score``; ties go to the smaller id. A
    query is not its own neighbour. Vectors that are null or hold null or
    non-finite components take no part, and vectors meet only those of their
    own length. With fewer than k candidates all are returned. Rows repeating an id
    count once, with the first of their vectors by value.

    Candidates are dealt into stripes by id and each stripe meets each stripe
    of queries in one task, so no task holds more than the two stripes.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    usable = F.col(vector_col).isNotNull() & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), whole.alias("v"), F.expr(is_query).alias("is_query"))
    rows = rows.groupBy("id").agg(F.min(F.struct("v", "is_query")).alias("row")).select("id", "row.*").withColumn(
        "width", F.size("v"))
    total = vectors.count()
    stripes = max(1, -(-total // stripe_rows))
    queries = rows.filter("is_query")
    query_stripes = max(1, -(-queries.count() // QUERY_STRIPE_ROWS)) if stripes > 1 else 1
    place = F.xxhash64("id")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("id", "v", "width", F.pmod(place, F.lit(stripes)).cast("int").alias("stripe"),
                             everywhere(query_stripes).alias("query_stripe"))
    asked = queries.select("id", "v", "width", F.pmod(place, F.lit(query_stripes)).cast("int").alias("query_stripe"),
                           everywhere(stripes).alias("stripe"))

    def meet(candidate: pa.Table, query: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if candidate.num_rows and query.num_rows:
            ids = candidate.column("id").to_numpy()
            columns = np.ascontiguousarray(_matrix(candidate.column("v"), len(ids)).T)
            for own, vector in zip(query.column("id").to_numpy(), _matrix(query.column("v"), query.num_rows)):
                best, score = top_of_stripe(vector, columns, ids, own, k)
                found.append((np.full(len(best), own), best, score))
        merged = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found) if found else [()] * 3)]
        return pa.table(dict(zip(("query_id", id_col, "score"), merged)))

    cell = ["width", "stripe", "query_stripe"]
    best = candidates.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(
        meet, f"query_id bigint, `{id_col}` bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", id_col, "score")
