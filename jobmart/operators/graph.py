"""Iterative graph algorithms over edge DataFrames.

Both algorithms loop on the driver over *iterations* only; every iteration
is a distributed join and aggregate. Lineage is cut with ``checkpoint()``
(into the session's shared checkpoint folder) every few iterations so the
plan does not grow with the number of iterations and a lost executor only
recomputes from the last checkpoint. Neither returns an unfinished result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "id",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    Edges are rewired towards the smallest ids in sight until each vertex
    points at its component's smallest one: first every vertex hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Both steps keep
    components as they are, and together they shorten a chain by a factor each
    round, so long chains need few rounds. Runs until nothing changes. Isolated
    vertices keep their own id; edges with a null end are ignored. Returns
    ``(id, component)``.
    """
    high, low = F.greatest(src, dst), F.least(src, dst)
    links = edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst))).select(
        high.alias("u"), low.alias("v")).distinct().checkpoint()
    before = None
    while (state := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        before = state
        both = links.union(links.select("v", "u"))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(nearest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        links = links.checkpoint()
        nearest = links.groupBy("u").agg(F.min("v").alias("v"))
        handed = links.join(nearest.withColumnRenamed("v", "m"), "u").filter("v > m").select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        links = nearest.union(handed).distinct().checkpoint()
    ids = vertices.select(F.col(id_col).alias("id")).distinct()
    return ids.join(links, ids["id"] == links["u"], "left").select("id", F.coalesce("v", "id").alias("component"))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10, max_iterations: int = 400,
             check_every: int = 4) -> DataFrame:
    """Weighted PageRank of an undirected graph, ranks summing to 1.

    Solves r_i = (1 - d)/N + d * sum_j r_j * w_ij / W_j, where W_j is the total
    edge weight of vertex j, by power iteration from the uniform vector until
    the largest change is below ``tol``; raises if ``max_iterations`` do not get
    there. The change is measured every
    ``check_every`` iterations (one small job); in between, iterations only
    extend the plan, which is cut by a checkpoint at each check. Returns
    ``(id, rank)``.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    out_weight = both.groupBy("src").agg(F.sum("w").alias("total_w"))
    # Transition weights w_ij / W_j, keyed by the sending vertex j (= src).
    trans = both.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("total_w")).alias("p")).checkpoint()
    nodes = both.select(F.col("src").alias("id")).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    base = (1.0 - damping) / n
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    for it in range(1, max_iterations + 1):
        contrib = trans.join(ranks.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("__in")
        )
        ranks = nodes.join(contrib.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("__in"), F.lit(0.0))).alias("rank")
        )
        if it % check_every and it != max_iterations:
            continue
        ranks = ranks.checkpoint()
        # The last step's change bounds the distance to the fixed point.
        step = trans.join(ranks.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("__in")
        )
        nxt = nodes.join(step.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("__in"), F.lit(0.0))).alias("__next")
        )
        delta = nxt.join(ranks, "id").agg(F.max(F.abs(F.col("__next") - F.col("rank")))).first()[0]
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank changed by {delta} after {max_iterations} iterations, more than {tol}")
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("id", (F.col("rank") / F.lit(total)).alias("rank"))
