"""SimHash groups against plain Python over all pairs."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from contrail.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    """component by row, by following close fingerprints from every row."""
    prints = [plain_fingerprint(t) for _, t in rows]
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            at = todo.pop()
            for j in range(len(rows)):
                if j not in seen and (prints[at] ^ prints[j]).bit_count() <= 3:
                    seen.add(j)
                    todo.append(j)
        out.append((rows[i][0], prints[i], min(rows[j][0] for j in seen)))
    return sorted(out)


def test_groups_equal_all_pairs(documents):
    random.seed(1)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [random.choices(vocabulary, k=400) for _ in range(12)]
    rows = []
    for i in range(150):
        words = list(random.choice(base))
        for _ in range(random.choice([0, 1, 3, 40])):
            words[random.randrange(len(words))] = random.choice(vocabulary)
        rows.append((i * 7, " ".join(words)))
    rows += [(2000, None), (2001, ""), (2002, "One"), (2003, "one two"), (2004, "É é x\ty"), (2005, "a " * 5000), (3, "one")]
    got = simhash.near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == plain_groups(rows)


def test_tiles_are_cut_and_joined(documents, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    monkeypatch.setattr(simhash, "RUN", 4)
    rows = [(i, f"alpha beta {i // 3}") for i in range(90)]
    got = simhash.near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == plain_groups(rows)


def test_odd_tables(spark, documents):
    assert simhash.near_duplicates(documents([])).count() == 0
    docs = documents([(None, "x y z"), (1, "x y z"), (1, "x y z"), (None, "other words here")])
    docs = docs.withColumn("component_id", F.lit("taken")).withColumn("ones", F.lit(1))
    got = sorted([(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()], key=str)
    assert got == [(1, 1), (1, 1), (None, 1), (None, None)]


def test_rows_without_an_id_link_others(spark, documents, monkeypatch):
    prints = spark.createDataFrame([(9, 0b111111), (None, 0b111), (1, 0), (None, -1)], "doc_id bigint, fingerprint bigint")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: prints)
    got = sorted([(r.doc_id, r.component_id) for r in simhash.near_duplicates(documents([])).collect()], key=str)
    assert got == [(1, 1), (9, 1), (None, 1), (None, None)]
