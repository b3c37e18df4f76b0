"""Ranked search against plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from contrail.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, top=20):
    counted = [(i, Counter(plain_terms(t))) for i, t in docs]
    total = sum(1 for _, c in counted if c)
    length = sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            n = sum(c.values())
            m = 100 - 25 + (25 * n * total) // length if length else 0
            score = 0
            for t in plain_terms(text):
                w = math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                score += w * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m)) if c[t] else 0
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, k, d, -s) for k, (s, _, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_equals_scoring_every_document(spark, documents, small_dir):
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
    docs = [(r.doc_id, r.text) for r in read("documents").collect()]
    items = [(r.item_id, r.text) for r in read("benchmark").collect()]
    assert rows(ranking.best_documents(read("documents").repartition(3), read("benchmark"))) == plain_ranking(docs, items)


def test_small_parts_and_blocks_change_nothing(spark, documents, monkeypatch):
    random.seed(5)
    words = [f"w{int(random.paretovariate(0.7)) % 300}" for _ in range(20_000)]
    docs = [(i, " ".join(random.choices(words, k=random.randrange(1, 60)))) for i in range(600)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)]  # ties beyond the end of the list
    docs += [(2000, None), (2001, ""), (2002, "É É é W1"), (2003, "w1 " * 9000), (-4, docs[3][1])]
    items = [(i, " ".join(random.choices(words, k=12))) for i in range(12)] + [(50, docs[3][1]), (51, None), (52, "?!"), (53, "absent"), (54, "É-w1")]
    table = spark.createDataFrame(items + items[:3], "item_id bigint, text string")
    monkeypatch.setattr(ranking, "PART_CELLS", 3000)
    assert rows(ranking.best_documents(documents(docs), table, block_terms=40)) == plain_ranking(docs, items)


def test_clusters_are_passed_over_only_by_their_bound():
    rng = np.random.default_rng(2)
    values = np.where(rng.random((400, 30)) < 0.2, rng.integers(1, 1000, (400, 30)), 0).astype("i4")
    # two kinds of documents: the first has little of the item's terms
    values[:200, :12], values[:200, 12:21], values[200:, 21:] = values[:200, :12] // 50, 0, 0
    part, weights = ranking.Part(np.arange(400), values), np.ones(30, "i8")
    for term in range(30):
        docs, starts, summary = part.clusters(term)
        assert sorted(docs.tolist()) == np.flatnonzero(values[:, term]).tolist()
        for low, high, top in zip(starts, [*starts[1:], len(docs)], summary):
            assert (values[docs[low:high]].max(axis=0) == top).all()
    item, best = ranking.Item(0, np.arange(12), np.ones(12, "i8")), ranking.Best(5)
    scored = ranking.search_part(part, item, weights, best)
    totals = values[:, :12].sum(axis=1)
    assert best.scores.tolist() == np.sort(totals)[::-1][:5].tolist()
    assert scored < (totals > 0).sum()


def test_empty_tables_and_repeated_ids(spark, documents):
    one = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert rows(ranking.best_documents(documents([]), one)) == []
    assert rows(ranking.best_documents(documents(["one"]), one.limit(0))) == []
    clash = documents([(None, "one two"), (7, "one"), (7, "one")]).withColumn("number", F.lit(3))
    assert [r[2] for r in rows(ranking.best_documents(clash, one))] == [7, 7, None]
