"""Toxicity scores that see through disguised spelling.

A suspicious token is read as the output of a noisy channel: leetspeak
replaced letters, marks or spaces were put between them, letters were repeated.
Viterbi decoding over the lattice of readings finds the spelling that a
character language model of the corpus finds likeliest. A sparse logistic model
of word stems then scores the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.samples import fold_of, labelled_sample
from contrail.llm.text import as_bytes, map_texts, texts_of
from contrail.sources.tables import read_table

SAMPLE_ROWS = 3000
TOXIC = 0.7

# What a character may stand for, besides itself.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
# Costs in nats: reading a character as a substitute, dropping one that could be a substitute, dropping
# another mark, dropping a repeated letter, and taking a mark for the gap between two words.
SUBSTITUTE, DROP_LEET, DROP_MARK, DROP_REPEAT, KEEP_GAP = 1.0, 12.0, 0.5, 0.5, 2.0

_EDGES = ".,;:?\"'()[]{}<>*#%&-_/\\~^`=…“”„«»¡¿"
_NOISE = re.compile(r"([$!@+|])\1+")
_TRIPLE = re.compile(r"([^\W\d_])\1\1")
# Three or more single characters with one space between them.
_SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")

# Classes of bytes for the language model: 0 a word's edge, 1-26 a-z, 27 all other letters' bytes.
CLASSES = 28
_CLASS = np.zeros(256, "i8")
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 27


def count_characters(docs: DataFrame) -> DataFrame:
    """(gram, n): how often three byte classes follow each other in all texts."""
    def one(part: pa.RecordBatch) -> dict:
        classes = _CLASS[np.frombuffer(b"  ".join([b"", *texts_of(part), b""]), "u1")]
        counts = np.bincount((classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:])
        seen = np.flatnonzero(counts)
        return {"gram": seen.astype("i4"), "n": counts[seen]}

    return map_texts(as_bytes(docs), one, "gram int, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


class CharacterModel:
    """Costs (negative log probabilities) of a character class after the two before it.

    The table has at most 28^3 rows, whatever the size of the corpus.
    """

    def __init__(self, counts: DataFrame):
        table = np.zeros(CLASSES ** 3)
        for row in counts.collect():
            table[row["gram"]] = row["n"]
        table = table.reshape(CLASSES, CLASSES, CLASSES)
        pairs = table.sum(axis=0) + 1
        lower = pairs / pairs.sum(axis=1, keepdims=True)
        self.costs = -np.log((table + 5 * lower[None]) / (table.sum(axis=2, keepdims=True) + 5))
        self._list = self.costs.tolist()

    def decode(self, token: str) -> str:
        """The likeliest spelling behind ``token``; may hold spaces."""
        states = {(0, 0): (0.0, "")}
        for i, char in enumerate(token):
            options = []
            if char.isalpha():
                options.append((char, 0.0))
                if i and token[i - 1] == char:
                    options.append(("", DROP_REPEAT))
            else:
                options += [(c, SUBSTITUTE) for c in LEET.get(char, "")]
                options.append(("", DROP_LEET if char in LEET else DROP_MARK))
                if char not in LEET:
                    options.append((" ", KEEP_GAP))
            ahead: dict = {}
            for (first, second), (cost, out) in states.items():
                for text, extra in options:
                    total, a, b = cost + extra, first, second
                    for code in text.encode("utf-8", "replace"):
                        c = int(_CLASS[code])
                        total += self._list[a][b][c]
                        a, b = b, c
                    if (a, b) not in ahead or total < ahead[a, b][0]:
                        ahead[a, b] = total, out + text
            states = ahead
        return min((cost + self._list[a][b][0], out) for (a, b), (cost, out) in states.items())[1]


def squeezed(word: str) -> str:
    """``word`` with every repeated letter written once, so that a wrongly kept one does not matter."""
    return "".join(c for c, before in zip(word, " " + word) if c != before)


class Reader:
    """Turns a text into the words of its restored form, remembering tokens already decoded."""

    MEMORY = 300_000

    def __init__(self, model: CharacterModel):
        self.model = model
        self.known: dict[str, tuple[str, ...]] = {}

    def _token(self, token: str) -> tuple[str, ...]:
        core = _NOISE.sub("", token.strip(_EDGES)).strip(_EDGES).rstrip("!")
        if not core.isalpha() or _TRIPLE.search(core):
            if not any(c.isalpha() for c in core):
                return ()
            core = self.model.decode(core)
        return tuple(squeezed(w) for w in core.split())

    def words(self, text: str) -> set[str]:
        """The distinct words of the restored text, lower-cased and squeezed."""
        text, known = text.lower(), self.known
        if len(known) > self.MEMORY:
            known.clear()
        found: set[str] = set()
        for token in set(text.split()):
            words = known.get(token)
            if words is None:
                words = known[token] = self._token(token)
            found.update(words)
        for run in _SPACED.finditer(text):
            if sum(c.isalpha() for c in run[0]) >= 2:
                found.update(squeezed(w) for w in self.model.decode(run[0]).split())
        return found


def stems(words: set[str]) -> Iterator[str]:
    """What the scorer looks at: each word, and the beginnings of longer ones."""
    for word in words:
        yield word + " "
        if len(word) > 3:
            yield word[:4]
            if len(word) > 4:
                yield word[:5]


class StemModel:
    """Sparse logistic regression on the stems present in a text."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, words: set[str]) -> float:
        get = self.weights.get
        total = self.bias + sum(get(s, 0.0) for s in set(stems(words)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def fit(texts: list[set[str]], labels: np.ndarray, share: float, penalty: float = 5e-4, steps: int = 400) -> StemModel:
    """Fit by accelerated proximal gradient with an L1 penalty.

    Both classes weigh the same. Stems in fewer than three toxic texts are not
    looked at. Without texts of both classes every score is ``share``, the share
    of toxic texts among all labels.
    """
    if len(set(labels.tolist())) < 2:
        share = min(max(share, 1e-3), 1 - 1e-3)
        return StemModel({}, math.log(share / (1 - share)))
    counts: Counter = Counter()
    for words, label in zip(texts, labels):
        if label:
            counts.update(set(stems(words)))
    names = {s: i for i, s in enumerate(sorted(s for s, n in counts.items() if n >= 3))}
    rows, columns = [], []
    for i, words in enumerate(texts):
        ids = [names[s] for s in set(stems(words)) if s in names]
        rows.append(np.full(len(ids), i))
        columns.append(np.array(ids, "i8"))
    row, column = np.concatenate(rows), np.concatenate(columns)
    weight = 0.5 / np.where(labels == 1, labels.sum(), (1 - labels).sum())
    # the largest curvature of the loss, by power iteration
    probe = np.ones(len(names) + 1)
    for _ in range(20):
        ahead = np.bincount(row, probe[column], len(texts)) + probe[-1]
        back = np.r_[np.bincount(column, (weight * ahead)[row], len(names)), (weight * ahead).sum()]
        size = np.linalg.norm(back)
        probe = back / size
    rate = 4 / (1.1 * size)
    theta = np.zeros(len(names) + 1)
    ahead_of, pace = theta.copy(), 1.0
    for _ in range(steps):
        margin = np.bincount(row, ahead_of[column], len(texts)) + ahead_of[-1]
        error = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels)
        new = ahead_of - rate * np.r_[np.bincount(column, error[row], len(names)), error.sum()]
        new[:-1] = np.sign(new[:-1]) * np.maximum(0, np.abs(new[:-1]) - rate * penalty)
        faster = (1 + math.sqrt(1 + 4 * pace ** 2)) / 2
        ahead_of, theta, pace = new + (pace - 1) / faster * (new - theta), new, faster
    return StemModel({s: float(theta[i]) for s, i in names.items() if theta[i]}, float(theta[-1]))


def _decoded(text: bytes | None) -> str:
    return (text or b"").decode("utf-8", "replace")


def fit_on(docs: DataFrame, labels: DataFrame, characters: CharacterModel, sample_rows: int = SAMPLE_ROWS) -> StemModel:
    """A stem model fitted to ``labels.toxic`` on at most ``sample_rows`` documents of either class."""
    sample, share = labelled_sample(docs, labels, "toxic", sample_rows)
    sample = sample[~sample["text"].duplicated()]
    reader = Reader(characters)
    return fit([reader.words(_decoded(t)) for t in sample["text"]], sample["label"].to_numpy("f8"), share)


def score_toxicity(docs: DataFrame, characters: CharacterModel, model: StemModel) -> DataFrame:
    """(doc_id, score, reasons) for every row of ``docs``; a null text counts as empty.

    ``reasons`` are the restored words that raise the score.
    """
    reader = Reader(characters)

    def one(part: pa.RecordBatch) -> dict:
        words = [reader.words(_decoded(t)) for t in part.column("text").to_pylist()]
        raising = [sorted(w for w in x if sum(model.weights.get(s, 0.0) for s in stems({w})) > 0.5) for x in words]
        return {"doc_id": part.column("doc_id"), "score": np.array([model.score(x) for x in words], "f8"),
                "reasons": pa.array(raising, pa.list_(pa.string()))}

    return map_texts(as_bytes(docs, "doc_id"), one, "doc_id bigint, score double, reasons array<string>")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table; a third of the ids is held out from fitting."""
    docs, held = read_table(spark, data_dir, "documents"), fold_of(F.col("doc_id"), 3) == 1
    characters = CharacterModel(count_characters(docs))
    model = fit_on(docs, read_table(spark, data_dir, "labels").where(~held), characters)
    return score_toxicity(docs, characters, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "reasons")
