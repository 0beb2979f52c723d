"""The corpus operators with production settings: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` holds Parquet tables named ``documents`` (doc_id, text, lang,
source, n_chars), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding).
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import host_rules, jaccard_join, license_scan, mixing, packing, quality_model, repeated_passages, sharding, source_divergence, surrogates, tokens, vector_search
from jobmart.sources.files import read_table

log = logging.getLogger("jobmart")

N_SHARDS = 16
SEQUENCE_LENGTH = 2048


def vocabulary_path() -> str:
    """The word vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the form rules, judged by themselves and by their host."""
    judged = host_rules.judge_documents(read_table(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards, and its shard if there were 17."""
    sharded = sharding.shard_documents(read_table(spark, data_dir, "documents"), N_SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where the token pieces of ``docs`` lie in training sequences, with a checksum of each piece."""
    ids = docs.select("doc_id", tokens.token_ids(vocabulary_path())("text").alias("ids"))
    pieces = packing.token_pieces(ids, "ids", SEQUENCE_LENGTH).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(pieces, "length", ["doc_id", "piece"], SEQUENCE_LENGTH)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    scored = quality_model.score_documents(read_table(spark, data_dir, "documents"),
                                           read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "epochs", "sampled")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all."""
    return vector_search.search(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in every document, with their labels and places."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.replace_personal_data(read_table(spark, data_dir, "documents"), surrogate_key())


def surrogate_key() -> str:
    """The secret that fixes surrogates, from ``SURROGATE_KEY``; without it they can be guessed."""
    key = os.environ.get("SURROGATE_KEY", "")
    if not key:
        log.warning("SURROGATE_KEY is not set: anyone can recompute the surrogates")
    return key


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 90% common runs of three words."""
    return jaccard_join.near_duplicate_components(read_table(spark, data_dir, "documents"), words=3, threshold=0.9)


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each source depart from its language and from the other sources."""
    return source_divergence.audit_sources(read_table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that stand anywhere else too."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
