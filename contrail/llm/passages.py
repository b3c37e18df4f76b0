"""Removal of passages that repeat across documents.

Every run of ``window_words`` words is hashed; a shuffle of the hashes tells each
block of documents which of its windows seem to start earlier in the corpus, and
where. Their words are fetched from there and compiled into Aho-Corasick automata,
which then find every occurrence in the block. Words decide, so equal hashes of
different words remove nothing.
"""

from __future__ import annotations

from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import as_bytes, word_hashes
from contrail.sources.tables import read_table

WINDOW_WORDS = 20
# Aimed-at text bytes in a block of documents, and windows in a bucket of hashes.
BLOCK_BYTES = 4 << 20
BUCKET_WINDOWS = 4_000_000
# Words in the passages of one automaton; it has at most a node for each.
AUTOMATON_WORDS = 500_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: np.ndarray, length: int = WINDOW_WORDS) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, given the words' hashes.

    Hashes of runs of 1, 2, 4, ... words are joined by doubling.
    """
    if len(words) < length:
        return np.empty(0, "u8")
    runs, size, factor = _mix(words), 1, _ODD
    done, covered = None, 0
    while True:
        if length & size:
            if done is None:
                done, covered = runs, size
            else:
                n = len(words) - covered - size + 1
                done, covered = _mix(done[:n] * _ODD + runs[covered:covered + n]), covered + size
        if covered == length:
            return done
        runs = _mix(runs[:-size] * factor + runs[size:]) if len(runs) > size else runs[:0]
        size *= 2


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def in_order(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents in the order in which their passages count as earlier."""
    return rows.sort_values(["doc_id", "text"], na_position="last", kind="stable")


class Block:
    """The words and windows of one block of documents, in the order of doc_id."""

    def __init__(self, rows: pd.DataFrame, window_words: int, buckets: int):
        rows = in_order(rows)
        self.rows, self.length = rows, window_words
        self.words = [(t or b"").split() for t in rows["text"]]
        self.counts = np.array([len(w) for w in self.words], "i8")
        self.first_word = np.cumsum(self.counts) - self.counts
        hashed = word_hashes([w for doc in self.words for w in doc])
        per_doc = np.maximum(0, self.counts - window_words + 1)
        # windows of each document, as positions in the block's run of words
        self.doc = np.repeat(np.arange(len(per_doc)), per_doc)
        self.start = np.arange(len(self.doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc) + self.first_word[self.doc]
        hashes = window_hashes(hashed, window_words)[self.start] if len(self.start) else np.empty(0, "u8")
        self.all_hashes = hashes
        # the first window of each hash, ordered by bucket and then by position
        own = np.sort(np.unique(hashes, return_index=True)[1])
        bucket = (hashes[own] % np.uint64(buckets)).astype("i4")
        order = np.argsort(bucket, kind="stable")
        self.distinct, self.bucket = own[order], bucket[order]
        self.hashes = hashes[self.distinct]

    def shares(self, block: int) -> pd.DataFrame:
        """One row per bucket: hashes and, for each document in it, its id and number of them."""
        doc_ids = self.rows["doc_id"].fillna(np.iinfo("i8").max).to_numpy("i8")[self.doc[self.distinct]]
        cuts = np.flatnonzero(np.r_[True, np.diff(self.bucket) != 0, True]) if len(self.bucket) else np.zeros(1, "i8")
        out = []
        for low, high in zip(cuts, cuts[1:]):
            ids = doc_ids[low:high]
            new = np.flatnonzero(np.r_[True, np.diff(ids) != 0])
            out.append((block, int(self.bucket[low]), self.hashes[low:high].tobytes(), ids[new].tobytes(),
                        np.diff(np.r_[new, high - low]).astype("i4").tobytes()))
        return pd.DataFrame(out, columns=["block", "bucket", "hashes", "doc_ids", "counts"])

    def repeats(self, flags: pd.DataFrame) -> pd.DataFrame:
        """The windows to fetch from other blocks (or this one), as hashes per block that holds the earliest start.

        Of a run of repeated windows those are taken that together cover its words.
        """
        flags = flags.sort_values("bucket")
        first = np.concatenate([np.unpackbits(np.frombuffer(f, "u1"), count=n) for f, n in zip(flags["first"], flags["n"])])
        owners = np.concatenate([np.frombuffer(x, "i4") for x in flags["owners"]])
        seen = np.ones(len(self.start), bool)
        seen[self.distinct[first > 0]] = False
        at = np.flatnonzero(seen)
        if not len(at):
            return pd.DataFrame([], columns=["block", "hashes"])
        new = np.r_[True, (np.diff(at) > 1) | (np.diff(self.doc[at]) > 0)]
        since = np.arange(len(at)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        wanted = np.unique(self.all_hashes[at[(since % self.length == 0) | np.r_[new[1:], True]]])
        owner = owners[self.find(wanted)]
        return pd.DataFrame([(int(o), wanted[owner == o].tobytes()) for o in np.unique(owner)], columns=["block", "hashes"])

    @cached_property
    def by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """The order of ``hashes`` by value, and their sorted values."""
        order = np.argsort(self.hashes)
        return order, self.hashes[order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Where these hashes are in ``self.hashes``."""
        order, values = self.by_hash
        return order[np.searchsorted(values, hashes)]

    def passages(self, hashes: bytes) -> bytes:
        """The words of the windows with these hashes, one window a line."""
        found = self.distinct[self.find(np.frombuffer(hashes, "u8"))]
        doc = self.doc[found]
        starts = self.start[found] - self.first_word[doc]
        return b"\n".join([b" ".join(self.words[d][s:s + self.length]) for d, s in zip(doc.tolist(), starts.tolist())])


def locate(texts: list[list[bytes]], passages: list[tuple[bytes, bool]], length: int) -> list[np.ndarray]:
    """Per text, which words lie in an occurrence of a passage of ``length`` words.

    A passage marked True begins in these texts; its first occurrence is left
    alone. Words become characters, those in no passage the character 0.
    """
    edges = [np.zeros(len(words) + 1, "i4") for words in texts]
    step = max(1, AUTOMATON_WORDS // length)
    for low in range(0, len(passages), step):
        codes: dict[bytes, str] = {}
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for n, (passage, own) in enumerate(passages[low:low + step], 1):
            # no surrogates among the characters
            key = "".join([codes.setdefault(w, chr(len(codes) + (1 if len(codes) < 0xD7FF else 0x801))) for w in passage.split()])
            automaton.add_word(key, n if own else 0)
        automaton.make_automaton()
        met: set[int] = set()
        for words, edge in zip(texts, edges):
            for end, own in automaton.iter("".join([codes.get(w, "\0") for w in words])):
                if own and own not in met:
                    met.add(own)
                    continue
                edge[end - length + 1] += 1
                edge[end + 1] -= 1
    return [np.cumsum(edge)[:-1] > 0 for edge in edges]


def confirm(rows: pd.DataFrame) -> pd.DataFrame:
    """For the windows of one bucket, which block holds the earliest start of each hash.

    Returns per row, for each of its hashes, a bit that says whether it is this
    one, and the block's number.
    """
    hashes = [np.frombuffer(x, "u8") for x in rows["hashes"]]
    sizes = [len(h) for h in hashes]
    ids = np.concatenate([np.repeat(np.frombuffer(d, "i8"), np.frombuffer(c, "i4"))
                          for d, c in zip(rows["doc_ids"], rows["counts"])])
    blocks = np.repeat(rows["block"].to_numpy("i4"), sizes)
    every = np.concatenate(hashes)
    order = np.lexsort((blocks, ids, every))
    new = np.r_[True, np.diff(every[order]) != 0]
    first, owners = np.zeros(len(every), bool), np.empty(len(every), "i4")
    first[order[new]] = True
    owners[order] = blocks[order[new]][np.cumsum(new) - 1]
    cuts = np.cumsum(sizes)[:-1]
    return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "n": sizes,
                         "first": [np.packbits(x).tobytes() for x in np.split(first, cuts)],
                         "owners": [x.tobytes() for x in np.split(owners, cuts)]})


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs``.

    ``text`` is what is left, words joined by one space. A word goes if a window
    of ``window_words`` words covers it whose words also start earlier: in a
    smaller doc_id, or in the same document at an earlier word. Windows are
    judged on the input. Null texts have no words; rows with the same doc_id are
    taken in the order of their texts, rows without one come last, in a fixed order.
    Should two windows of different words have the same hash, a repeat next to
    them may stay; nothing else is removed.
    """
    texts = as_bytes(docs, "doc_id")
    total = texts.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    blocks = 1 + total // BLOCK_BYTES
    buckets = 1 + total // (6 * BUCKET_WINDOWS)  # a word takes about six bytes
    dealt_by = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    dealt = texts.withColumn("block", F.pmod(dealt_by, F.lit(blocks)).cast("int")).repartition(blocks, "block")

    def shares(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return Block(rows, window_words, buckets).shares(key[0])

    def ask(key: tuple, rows: pd.DataFrame, flags: pd.DataFrame) -> pd.DataFrame:
        if not len(flags):
            return pd.DataFrame([], columns=["block", "asker", "hashes"])
        return Block(rows, window_words, buckets).repeats(flags).assign(asker=key[0])[["block", "asker", "hashes"]]

    def answer(key: tuple, rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(asked):
            return pd.DataFrame([], columns=["block", "own", "passages"])
        block = Block(rows, window_words, buckets)
        return pd.DataFrame({"block": asked["asker"], "own": asked["asker"] == key[0],
                             "passages": [block.passages(h) for h in asked["hashes"]]})

    def clean(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        rows = in_order(rows)
        words = [(t or b"").split() for t in rows["text"]]
        passages = [(p, own) for own, lines in zip(found["own"], found["passages"]) for p in lines.split(b"\n")]
        gone = locate(words, passages, window_words)
        kept = [b" ".join([w for w, g in zip(doc, cut.tolist()) if not g]) if cut.any() else b" ".join(doc)
                for doc, cut in zip(words, gone)]
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "n_words": [len(w) for w in words],
                             "n_removed": [int(g.sum()) for g in gone], "text": kept})

    hashes = dealt.groupBy("block").applyInPandas(
        shares, "block int, bucket int, hashes binary, doc_ids binary, counts binary")
    flags = hashes.groupBy("bucket").applyInPandas(confirm, "block int, bucket int, n int, first binary, owners binary")
    asked = dealt.groupBy("block").cogroup(flags.groupBy("block")).applyInPandas(ask, "block int, asker int, hashes binary")
    found = dealt.groupBy("block").cogroup(asked.groupBy("block")).applyInPandas(
        answer, "block int, own boolean, passages binary")
    return dealt.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(
        clean, "doc_id bigint, n_words bigint, n_removed bigint, text binary"
    ).withColumn("text", F.col("text").cast("string"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without passages that occur earlier in it."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
