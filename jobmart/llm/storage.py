"""Storing intermediate rows where the whole cluster can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobmart.sources.sinks import shared_root


def stored(rows: DataFrame) -> DataFrame:
    """``rows``, written once to the shared checkpoint folder.

    For narrow results of one expensive pass over the texts that several
    later steps read: they neither repeat the pass nor lose it with an
    executor.
    """
    shared_root(rows.sparkSession)
    return rows.checkpoint()
