import zlib
from collections import Counter

from pyspark.sql import functions as F

from jobmart.llm.sharding import rendezvous_shard, shard_documents


def test_slots_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("é"), "id").alias("text"))
    rows = shard_documents(docs, 8).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 300 < len(slots) < 450
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    assert 250 < sum(r.grown_shard == 8 for r in rows) < 420
    assert all((r.size, r.text_crc32) == (len(t := f"é{r.doc_id}".encode()) + 1, zlib.crc32(t)) for r in rows)


def test_shards_follow_their_weights(spark):
    counts = Counter(r[0] for r in spark.range(6000).select(rendezvous_shard(F.col("id"), {0: 1.0, 1: 2.0})).collect())
    assert 1800 < counts[0] < 2200


def test_odd_rows(odd_docs, no_docs):
    rows = shard_documents(odd_docs, 2).collect()
    assert len(rows) == 7 and len({(r.shard, r.slot) for r in rows}) == 7
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id in (2, 3)} == {(1, 0)}
    assert shard_documents(no_docs, 2).count() == 0
