"""The skill co-occurrence graph: clusters and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.operators.graph import connected_components, pagerank
from jobmart.plans.analytics import posting_skills, skill_pair_cooccurrence


def skill_cooccurrence_components(stg: DataFrame, min_postings: int = 25) -> DataFrame:
    """Each required skill with the smallest skill name of its frequent-co-occurrence cluster."""
    nodes = posting_skills(stg).select(F.col("skill").alias("id")).distinct()
    edges = skill_pair_cooccurrence(stg).filter(F.col("n_postings") >= min_postings).select(
        F.col("skill_a").alias("src"), F.col("skill_b").alias("dst")
    )
    labels = connected_components(nodes, edges)
    return labels.select(F.col("id").alias("skill"), "component")


def skill_rank(stg: DataFrame) -> DataFrame:
    """PageRank of skills in the co-occurrence graph weighted by shared postings."""
    edges = skill_pair_cooccurrence(stg).select(
        F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"), F.col("n_postings").alias("weight")
    )
    return pagerank(edges).select(F.col("id").alias("skill"), "rank")
