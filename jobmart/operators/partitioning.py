"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame, probe: DataFrame | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its input has fewer partitions than cores.

    CPU-heavy passes (regexes, JSON parsing, Python helpers) over a small
    input that arrives in a few large row groups would otherwise run on a
    few cores. A large input already has more partitions than cores and is
    returned unchanged, so no shuffle is added where the data is big.

    ``probe`` (default ``df``) is the frame whose partition count decides;
    pass the scan a plan starts from, since asking a plan that contains
    shuffles for its partitions makes adaptive execution run those shuffles.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = (df if probe is None else probe).rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (e.g. remote clients) keep the input's partitioning.
        return df
    return df.repartition(cores) if partitions < cores else df
