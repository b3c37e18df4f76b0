"""Quality classifier: a convolutional network over the bytes of a document.

Learned filters slide over every byte. Each overlapping chunk of the text keeps
every filter's strongest response; these are averaged over the chunks and
combined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.samples import fold_of, labelled_sample
from contrail.llm.text import as_bytes, map_texts, rewrite_documents, texts_of
from contrail.sources.tables import read_table

FILTERS = 16
WIDTH = 8
# Chunks are two steps long and start one step apart, so neighbours overlap by half.
STEP = 128
# Labelled documents used for fitting, per class.
SAMPLE_ROWS = 1500
EPOCHS = 8
# A document counts as good from this score on.
GOOD = 0.7
_TILE = 512  # steps convolved at a time


@dataclass
class ByteNetwork:
    """``filters[offset, byte]`` is what a byte adds to every filter's response."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float

    def responses(self, steps: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per step and filter the largest response and the position where it starts."""
        flat = np.concatenate([steps.ravel(), following])
        n = steps.size
        total = self.filters[0][flat[:n]]
        for offset in range(1, WIDTH):
            total += self.filters[offset][flat[offset:n + offset]]
        total = total.reshape(len(steps), STEP, -1)
        at = total.argmax(axis=1)
        return np.take_along_axis(total, at[:, None], axis=1)[:, 0], at

    def pooled(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chunk maxima (chunks x filters), where they start in the text, and the padded text."""
        count = max(2, -(-len(text) // STEP))
        data = np.zeros(count * STEP + WIDTH, "u1")
        data[:len(text)] = np.frombuffer(text, "u1")
        best, at = [], []
        for low in range(0, count, _TILE):
            high = min(count, low + _TILE)
            value, where = self.responses(data[low * STEP:high * STEP].reshape(-1, STEP),
                                          data[high * STEP:high * STEP + WIDTH])
            best.append(value)
            at.append(where + (np.arange(low, high) * STEP)[:, None])
        best, at = np.concatenate(best), np.concatenate(at)
        later = best[1:] > best[:-1]
        return np.where(later, best[1:], best[:-1]), np.where(later, at[1:], at[:-1]), data

    def score(self, text: bytes) -> float:
        """The probability that the text is good; an empty text has one too."""
        pooled = np.maximum(self.pooled(text)[0], 0).mean(axis=0)
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30))))


def fit(texts: list[bytes], labels: np.ndarray, share: float = 0.5, epochs: int = EPOCHS, seed: int = 7) -> ByteNetwork:
    """Fit by stochastic gradient descent with adaptive steps, one document at a time.

    ``share`` is the share of class 1 outside the sample, which the weights of
    the two classes restore. Without rows of both classes the score is ``share``.
    """
    random = np.random.default_rng(seed)
    net = ByteNetwork(random.normal(0, 0.2, (WIDTH, 256, FILTERS)).astype("f4"),
                      random.normal(0, 0.5, FILTERS), 0.0)
    net.filters[:, 0] = 0
    if len(set(labels.tolist())) < 2:
        net.weights[:] = 0
        net.bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return net
    weight = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    scale_f, scale_w, scale_b = np.full_like(net.filters, 1e-3), np.full(FILTERS, 1e-3), 1e-3
    offsets = np.arange(WIDTH)[:, None, None]
    for epoch in range(epochs):
        rate = 0.1 / (1 + epoch)
        for i in random.permutation(len(texts)):
            best, at, data = net.pooled(texts[i])
            pooled = np.maximum(best, 0).mean(axis=0)
            error = weight[i] * (1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.bias, -30, 30))) - labels[i])
            if abs(error) < 1e-3:
                continue
            back = (error * net.weights * (best > 0) / len(best)).astype("f4")
            cells = (np.broadcast_to(offsets, (WIDTH, *at.shape)), data[at[None] + offsets],
                     np.broadcast_to(np.arange(FILTERS), (WIDTH, *at.shape)))
            slope = np.zeros_like(net.filters)
            np.add.at(slope, cells, np.broadcast_to(back, (WIDTH, *at.shape)))
            slope[:, 0] = 0
            scale_f += slope ** 2
            net.filters -= rate * slope / np.sqrt(scale_f)
            scale_w += (error * pooled) ** 2
            net.weights -= rate * error * pooled / np.sqrt(scale_w)
            scale_b += error ** 2
            net.bias -= rate * error / np.sqrt(scale_b)
    return net


def score_quality(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; a null text counts as empty."""
    def one(part: pa.RecordBatch) -> dict:
        return {"doc_id": part.column("doc_id"), "score": np.array([net.score(t) for t in texts_of(part)], "f8")}

    return map_texts(as_bytes(docs, "doc_id"), one, "doc_id bigint, score double")


def keep_good(docs: DataFrame, net: ByteNetwork, least_score: float = GOOD) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least_score`` or more."""
    return rewrite_documents(docs, lambda texts: [net.score((t or "").encode()) >= least_score for t in texts])


def fit_on(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """A network fitted to ``labels.quality`` on at most ``sample_rows`` documents of either class."""
    sample, share = labelled_sample(docs, labels, "quality", sample_rows)
    return fit([bytes(t) for t in sample["text"]], sample["label"].to_numpy("f8"), share)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the ``documents`` table; a quarter of the ids is held out from fitting."""
    docs, held = read_table(spark, data_dir, "documents"), fold_of(F.col("doc_id"), 4) == 2
    net = fit_on(docs, read_table(spark, data_dir, "labels").where(~held))
    return score_quality(docs, net).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
