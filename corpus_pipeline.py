"""Turns a table of raw documents into token ids for language-model training.

Each stage gets the documents that the stage before it kept. All but the last
return them with their columns; the last returns token ids and byte spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.llm import bytecnn, phrases, pieces, pii, simhash
from contrail.session import scratch_path
from contrail.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the byte network, fitted to the ``labels`` table, takes for good."""
    return bytecnn.keep_good(docs, bytecnn.fit_on(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of SimHash near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents not contaminated by the ``benchmark`` table."""
    return phrases.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with personal data masked."""
    return pii.mask_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids, starts): token ids and where each token begins in the text's bytes."""
    return pieces.encode_documents(docs, pieces.model_in(), decode=False).drop("decoded")


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored and read back by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
