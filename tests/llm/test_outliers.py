"""Text statistics against plain counting, and verdicts on planted outliers."""

from __future__ import annotations

import random

from contrail.llm import outliers


def plain(text):
    words = text.encode().split()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(again))


def test_statistics():
    random.seed(4)
    texts = [" ".join(random.choices(["a", "bé", "c#", "\n", "d\n", "\x1c"], k=random.randrange(40))) for _ in range(300)]
    for text in [*texts, "", "x", "a b a b a b a", "same\nsame\n\n same"]:
        assert outliers.text_statistics(text.encode()) == plain(text)


def test_outliers_go_and_clean_texts_stay(spark, documents):
    random.seed(5)
    syllables = ["ka", "lo", "mi", "ter", "sun", "ve", "dor", "pin"]

    def prose(n):
        return " ".join("".join(random.choices(syllables, k=random.choice([1, 2, 3]))) for _ in range(n))

    clean = [(i, prose(random.randrange(60, 900))) for i in range(900)]
    junk = [(1000 + i, " ".join(w + "###" for w in prose(200).split())) for i in range(40)]
    docs = documents(clean[:500] + junk).union(documents(clean[500:890], source="rare", lang=None)).union(
        documents(clean[890:], source=None, lang="xx"))
    short = documents([(2000, None), (2001, ""), (2002, "few words"), (2003, "again and " * 100)])
    got = {r.doc_id: r for r in outliers.judge(docs.union(short)).collect()}
    assert len(got) == 944
    assert sum(not got[i].kept for i, _ in clean) <= 2
    assert not any(got[i].kept for i, _ in junk)
    assert all(got[i].base_failed and not got[i].kept for i in range(2000, 2004))


def test_null_sources_have_their_own_estimate(documents):
    random.seed(7)

    def text(ending):
        return " ".join("".join(random.choices("abcdefgh", k=random.randrange(3, 8))) + ending for _ in range(random.randrange(100, 300)))

    prose, tables = [(i, text("")) for i in range(1500)], [(2000 + i, text("|||")) for i in range(250)]
    for lang in ("en", None):
        docs = documents(prose, lang=lang).union(documents(tables, lang=lang, source=None))
        assert outliers.judge(docs).where("NOT kept").count() <= 2


def test_small_groups_and_tables_are_judged(documents):
    random.seed(8)

    def text(ending):
        return " ".join("".join(random.choices("abcdefgh", k=random.randrange(3, 8))) + ending for _ in range(random.randrange(100, 300)))

    few = documents([(i, text("" if i else "###")) for i in range(12)])
    assert [r.doc_id for r in outliers.judge(few).where("NOT kept").collect()] == [0]
    tables = documents([(100 + i, text("|||" if i else "")) for i in range(40)], source="tables")
    both = documents([(i, text("")) for i in range(99)]).union(tables)
    assert [r.doc_id for r in outliers.judge(both).where("NOT kept").collect()] == [100]


def test_odd_tables(documents):
    assert outliers.judge(documents([])).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    assert [r.kept for r in outliers.judge(documents([(1, text), (1, text), (None, text)])).collect()] == [True] * 3
