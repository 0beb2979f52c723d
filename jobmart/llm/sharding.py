"""Sharding by rendezvous hashing.

Every shard draws a number for a record's key, and the lowest draw takes the
record. A shard's draws do not depend on the other shards, so adding one moves
only the records it wins, and removing one moves only the records it held.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.running_totals import BUCKETS, running_total
from jobmart.llm.storage import stored


def uniform(*values: Column) -> Column:
    """A number between 0 and 1, both excluded, fixed by the values' hash."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 11) + F.lit(0.5)) / F.lit(float(2**53))


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a key, each shard taking records in proportion to its weight.

    Records with a null key share one shard.
    """
    draws = [F.struct((-F.log(uniform(key, F.lit(shard))) / weight).alias("draw"), F.lit(shard).alias("shard"))
             for shard, weight in weights.items()]
    return (F.least(*draws) if len(draws) > 1 else draws[0]).getField("shard")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    weights: Mapping[int, float] | None = None) -> DataFrame:
    """Each document's size, checksum, ``shard``, place in it (``slot``) and shard after growing by one.

    The shard depends on the id alone. Slots count from 0 without gaps in the
    order of hashed ids. A null text has no bytes. Repeated rows get the same
    shard and a slot each. Other columns of ``docs`` are left out.
    """
    weights = dict(weights or dict.fromkeys(range(shards), 1.0))
    key = F.col(id_col)
    rows = stored(docs.select(
        key,
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, weights | {max(weights) + 1: 1.0}).alias("grown_shard"),
        F.lit(1).cast("bigint").alias("__one"),
    ))
    bucket = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(BUCKETS))
    return running_total(rows, "shard", bucket, [id_col, "text_crc32", "size"], "__one", "slot").drop("__one")
