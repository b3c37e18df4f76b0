"""Held-out accuracy of the classifiers on small made-up corpora."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from contrail.llm import bytecnn, toxicity
from contrail.llm.samples import fold_of

SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "ve", "dor", "pin", "ra", "tel"]


def prose(n):
    return " ".join("".join(random.choices(SYLLABLES, k=random.choice([1, 2, 3]))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, documents):
    """900 texts; a third is full of marks, another third has an insult, sometimes in disguise (all made up)."""
    random.seed(8)
    rows, labels = [], []
    for i in range(900):
        words, kind = prose(random.randrange(10, 200)).split(), i % 3
        if kind == 1:
            words = [w.upper() + "!!" for w in words]
        if kind == 2:
            insult = random.choice(["blockhead", "nitwit", "dunce"])
            words.insert(random.randrange(len(words)), insult)
        rows.append((i, " ".join(words)))
        labels.append((i, int(kind != 1), int(kind == 2)))
    rows += [(5000, None), (5001, ""), (5002, "n1tw1t"), (5003, "d u n c e"), (5004, "bl0ckheeead"), (5005, prose(30000)), (None, "x")]
    return documents(rows), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def accuracy(scores, labels, label, held):
    joined = scores.join(labels, "doc_id").where(held)
    return joined.agg(F.avg(((F.col("score") >= 0.7).cast("int") == F.col(label)).cast("int"))).first()[0]


def test_quality_on_held_out_rows(corpus):
    docs, labels = corpus
    held = fold_of(F.col("doc_id"), 4) == 2
    scores = bytecnn.score_quality(docs, bytecnn.fit_on(docs, labels.where(~held), sample_rows=200))
    assert scores.count() == docs.count() and scores.where("score between 0 and 1").count() == docs.count()
    assert accuracy(scores, labels, "quality", held) > 0.97


def test_toxicity_on_held_out_rows(corpus):
    docs, labels = corpus
    held = fold_of(F.col("doc_id"), 3) == 1
    characters = toxicity.CharacterModel(toxicity.count_characters(docs))
    model = toxicity.fit_on(docs, labels.where(~held), characters)
    scores = toxicity.score_toxicity(docs, characters, model)
    assert scores.count() == docs.count()
    assert accuracy(scores, labels, "toxic", held) > 0.97
    disguised = {r.doc_id: r.score for r in scores.where("doc_id > 4999").collect()}
    assert all(disguised[i] >= 0.7 for i in (5002, 5003, 5004)) and disguised[5005] < 0.7


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    docs = documents(["some text", None])
    assert bytecnn.score_quality(docs, bytecnn.fit_on(docs, none)).count() == 2
    characters = toxicity.CharacterModel(toxicity.count_characters(documents([])))
    model = toxicity.fit_on(docs, none, characters)
    assert toxicity.score_toxicity(docs, characters, model).count() == 2
    assert toxicity.score_toxicity(documents([]), characters, model).count() == 0


def test_network_covers_the_whole_text():
    net = bytecnn.fit([b"good words here"] * 5 + [b"$$$ ### $$$"] * 5, bytecnn.np.array([1.0] * 5 + [0.0] * 5), 0.5, epochs=20)
    start = b"good words here " * 20_000
    assert net.score(start) > net.score(start + b"$$$ ### $$$ " * 20_000)
