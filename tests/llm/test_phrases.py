"""The positional index against plain search in each text."""

from __future__ import annotations

import gc
import random
import weakref

from contrail.llm import phrases


def items_table(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def plain(text, items, size=13):
    words, hit, ids = phrases.words_of(text), set(), []
    for item_id, item in items:
        wanted = phrases.words_of(item)
        length = min(size, len(wanted))
        windows = {tuple(wanted[i:i + length]) for i in range(len(wanted) - length + 1)} if wanted else set()
        at = [i for i in range(len(words) - length + 1) if tuple(words[i:i + length]) in windows]
        hit |= {i + k for i in at for k in range(length)}
        if at:
            ids.append(str(item_id))
    return len(words), len(hit), sorted(ids)


def test_matches_equal_plain_search(spark, documents):
    random.seed(2)
    words = "the of a to in und der é x1 7".split()
    items = [(i, " ".join(random.choices(words, k=random.choice([2, 5, 13, 14, 30])))) for i in range(25)]
    items += [(100, None), (101, "..."), (102, "Rare; phrase"), (103, "Rare; phrase")]
    texts = [" ".join(random.choices(words, k=random.randrange(200))) for _ in range(60)]
    texts += [f"start {items[3][1].upper()}, {items[4][1]} end", None, "", "rare phrase", "phrase", "rare", "of " * 3000]
    got = phrases.contamination(documents(texts), items_table(spark, items)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in got] == [plain(t, items) for t in texts]
    assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in got)
    blocks = phrases.find_matches(phrases.build_index(documents(texts)), items_table(spark, items), block_chars=60)
    hit = {r.doc_id: sorted(set(r.item_ids)) for r in blocks.collect()}
    assert hit == {i: plain(t, items)[2] for i, t in enumerate(texts)}


def test_blocks_of_items_are_let_go(spark, documents, monkeypatch):
    class Block(list):
        """A list that can be watched."""

    def watched(*args):
        for block in blocks(*args):
            held.append(weakref.ref(block := Block(block)))
            yield block
            del block
            gc.collect()
            left.append(sum(ref() is not None for ref in held))

    blocks, held, left = phrases.item_blocks, [], []
    monkeypatch.setattr(phrases, "item_blocks", watched)
    items = items_table(spark, [(i, f"item number x{i}") for i in range(3)])
    found = phrases.find_matches(phrases.build_index(documents(["an item number x1", "x2"])), items, block_chars=10)
    assert {r.doc_id: r.item_ids for r in found.collect()} == {0: ["1"], 1: []}
    assert left == [0, 0, 0]


def test_proximity(spark, documents):
    docs = documents(["blue whale swims", "whale that is very blue", "whale " + "x " * 30 + "blue", "blue", "whale"])
    index = phrases.build_index(docs)
    near = phrases.find_matches(index, items_table(spark, [(1, "blue whale")]), slack=3)
    assert {r.doc_id for r in near.collect() if r.item_ids} == {0, 1}


def test_odd_tables(spark, documents):
    item = items_table(spark, [(1, "a b")])
    assert phrases.contamination(documents([]), item).count() == 0
    docs = documents([(1, "a b"), (1, "a b"), (None, "a b")])
    got = phrases.contamination(docs, item).collect()
    assert sorted([(r.doc_id, r.n_hit) for r in got], key=str) == [(1, 2), (1, 2), (None, 2)]
    assert [r.contaminated for r in phrases.contamination(docs, items_table(spark, [])).collect()] == [False] * 3


def test_items_without_an_id_are_searched(spark, documents):
    items = spark.createDataFrame([(None, "one two three"), (4, "two three four")], "item_id bigint, text string")
    got = phrases.contamination(documents(["zero one two three four", "one two"]), items).collect()
    assert sorted((r.doc_id, r.n_hit, r.n_items) for r in got) == [(0, 4, 2), (1, 0, 0)]
