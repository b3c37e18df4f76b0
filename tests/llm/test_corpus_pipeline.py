"""The corpus pipeline from raw rows to token ids."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from contrail.llm import pii


def test_whole_run(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    got = corpus_pipeline.run(spark, small_dir)
    assert got.columns == ["doc_id", "ids", "starts"]
    assert got.select("doc_id").distinct().count() == got.count()
    assert 0.4 * docs.count() < got.count() < docs.count()


def test_stages_keep_columns_and_odd_rows(spark, documents, small_dir):
    docs = documents([(1, None), (None, None), (2, ""), (3, "mail me at a@b.test"), (3, "mail me at a@b.test")])
    docs = docs.withColumn("component_id", F.lit("x")).withColumn("n_words", F.lit(None).cast("int"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (docs, docs.limit(0)):
            assert stage(spark, rows, small_dir).columns == docs.columns, name
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir)
    assert sorted(r.text or "" for r in kept.collect()) == ["", "mail me at a@b.test"]
    masked = pii.mask_documents(docs).where("doc_id = 3").first()
    assert (masked.text, masked.n_chars) == ("mail me at [email]", 18)


def test_rows_are_judged_by_their_text_not_their_id(spark, documents, small_dir):
    item = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).first().text
    texts = ["the mill stands by a river", "nobody saw the other boat leave", "rain fell on both sides of the hill"]
    docs = documents([(7, t) for t in texts] + [(7, item), (None, item), (None, texts[0] + " again and again")])
    assert sorted(r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs.limit(3), small_dir).collect()) == sorted(texts)
    clean = corpus_pipeline.drop_benchmark_copies(spark, docs, small_dir)
    assert sorted(r.text for r in clean.collect()) == sorted([*texts, texts[0] + " again and again"])
