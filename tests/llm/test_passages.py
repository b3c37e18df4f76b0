"""Removal of repeated passages against a dictionary of all windows."""

from __future__ import annotations

import random

import pytest

from contrail.llm import passages


def plain(rows, size):
    rows = sorted(rows, key=lambda r: r[0])
    words = [(t or "").encode().split() for _, t in rows]
    first, out = {}, []
    for i, w in enumerate(words):
        for s in range(len(w) - size + 1):
            first.setdefault(tuple(w[s:s + size]), (i, s))
    for i, w in enumerate(words):
        gone = {s + k for s in range(len(w) - size + 1) if first[tuple(w[s:s + size])] != (i, s) for k in range(size)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        out.append((rows[i][0], len(w), len(gone), kept))
    return out


@pytest.mark.parametrize("size, block, bucket", [(20, 4 << 20, 4_000_000), (5, 2000, 200)])
def test_equal_to_dictionary(documents, monkeypatch, size, block, bucket):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block)
    monkeypatch.setattr(passages, "BUCKET_WINDOWS", bucket)
    random.seed(3)
    vocabulary = [f"w{i}" for i in range(500)] + ["é", "A", "a"]
    shared = [random.choices(vocabulary, k=n) for n in (19, 20, 21, 60, 200)]
    rows = []
    for i in range(120):
        words = random.choices(vocabulary, k=random.randrange(60))
        for _ in range(random.randrange(3)):
            passage = random.choice(shared)
            cut = random.randrange(len(passage))
            words += random.choice([passage, passage[cut:], passage[:cut]])
        rows.append((i * 3, " ".join(words + random.choices(vocabulary, k=5))))
    rows += [(1, "same " * 90), (2, "same " * 300), (4, None), (5, ""), (7, " x\x1cy\n" * 30), (10, rows[5][1])]
    got = passages.remove_repeats(documents(rows), size).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.n_removed, r.text) for r in got] == plain(rows, size)


def test_odd_tables(documents):
    assert passages.remove_repeats(documents([])).count() == 0
    text = " ".join(f"v{i}" for i in range(25))
    got = passages.remove_repeats(documents([(1, text), (1, text), (None, text)])).collect()
    assert sorted([(r.doc_id, r.n_removed) for r in got], key=str) == [(1, 0), (1, 25), (None, 25)]


def test_words_decide_not_hashes(documents, monkeypatch):
    texts = [" ".join(f"{c}{i}" for i in range(30)) for c in "abc"]
    rows = [(1, texts[0]), (2, texts[1]), (3, texts[2] + " " + texts[0]), (4, None)]
    hashes = {w.encode(): i for c in "abc" for i, w in enumerate(f"{c}{i}" for i in range(30))}
    # every word has the hash of the same word of the other texts
    monkeypatch.setattr(passages, "word_hashes", lambda words: passages.np.array([hashes[w] for w in words], "u8"))
    block = passages.Block(passages.pd.DataFrame(rows[:2], columns=["doc_id", "text"]).assign(
        text=[t.encode() for _, t in rows[:2]]), 20, 1)
    flags = passages.confirm(block.shares(0))
    asked = block.repeats(flags)
    lines = [(line, True) for h in asked["hashes"] for line in block.passages(h).split(b"\n")]
    assert lines and not any(gone.any() for gone in passages.locate(block.words, lines, 20))


def test_automata_find_every_occurrence(monkeypatch):
    monkeypatch.setattr(passages, "AUTOMATON_WORDS", 6)
    texts = [b"a b c d a b c".split(), b"x a b c b c d".split(), []]
    found = passages.locate(texts, [(b"a b c", True), (b"b c d", False), (b"q r s", False)], 3)
    assert [f.astype(int).tolist() for f in found] == [[0, 1, 1, 1, 1, 1, 1], [0, 1, 1, 1, 1, 1, 1], []]


def test_rows_without_id_are_spread(documents, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 300)
    shared = " ".join(f"s{i}" for i in range(25))
    got = passages.remove_repeats(documents([(None, f"t{i} {shared}") for i in range(20)] + [(7, shared)])).collect()
    assert sorted(r.n_removed for r in got) == [0] + [25] * 20
