"""From raw documents to packed training sequences, in five stages.

``run(spark, data_dir)`` applies the stages in order to the ``documents`` table
of a folder. Every stage's result is written to the shared checkpoint folder
and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import jaccard_join, mixing, quality_model, queries, surrogates
from jobmart.operators.lookups import broadcast_if_bounded
from jobmart.sources.files import read_table
from jobmart.sources.sinks import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    scored = quality_model.score_documents(docs, read_table(spark, data_dir, "labels"))
    return scored.filter("predicted = 1").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by at least 80% common runs of five words."""
    groups = jaccard_join.near_duplicate_components(docs, words=5, threshold=0.8)
    others = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(broadcast_if_bounded(others), "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    replaced = surrogates.replace_personal_data(docs, queries.surrogate_key())
    return replaced.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as the sources' target weights ask for."""
    return mixing.mixed_corpus(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of all documents that pass the stages."""
    docs = read_table(spark, data_dir, "documents")
    root = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        target = f"{root}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
