"""Ranked lexical search: the best documents for each of a set of texts.

Documents are scored by the terms they share with an item, rare terms first
(a BM25 in whole numbers). Every task keeps, per term, the documents that have
it, clustered by how alike they are. A cluster's summary holds the greatest
value that any of its documents has for each term, so it bounds all their
scores; a cluster is passed over only if that bound cannot reach the item's
list of best documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.text import as_bytes, map_texts, texts_of
from contrail.session import scratch_path
from contrail.sources.tables import read_table

TOP = 20
# Distinct terms of the items that are searched for together, in one pass over the documents.
BLOCK_TERMS = 5_000
# Distinct terms of the items that share a part of the index, and documents times terms in such a part.
GROUP_TERMS, PART_CELLS = 128, 4_000_000
# Documents in a cluster of a posting list, on average, and the length of the sketches that they are clustered by.
CLUSTER_DOCS, SKETCH = 32, 24

# Maps A-Z to a-z and every byte outside words (ASCII other than letters and digits) to a space.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_TO_WORDS).split()


class Item(NamedTuple):
    """A text to search for: its number, its distinct terms as places in the vocabulary, and how often it has each."""

    number: int
    terms: np.ndarray
    times: np.ndarray


class Corpus(NamedTuple):
    """Documents with a term, the terms of all documents, and each vocabulary term's weight."""

    documents: int
    length: int
    weights: np.ndarray

    def lengthening(self, n_terms: int) -> int:
        """What a document's length counts for: 100 for an average one."""
        return 75 + 25 * n_terms * self.documents // self.length


class Part:
    """The index of some documents: their values per term, and per term its clustered posting list."""

    def __init__(self, doc_ids: np.ndarray, values: np.ndarray):
        self.doc_ids, self.values = doc_ids, values
        signs = np.random.default_rng(0).choice(np.array([-1, 1], "f4"), (values.shape[1], SKETCH))
        sketch = values.astype("f4") @ signs
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def clusters(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents with ``term`` cluster by cluster, where each cluster begins, and the clusters' summaries."""
        if term not in self.lists:
            docs = np.flatnonzero(self.values[:, term])
            if not len(docs):
                return docs, docs, self.values[:0]
            centres = self.sketch[docs[::CLUSTER_DOCS]]
            nearest = (self.sketch[docs] @ centres.T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, nearest = docs[order], nearest[order]
            starts = np.flatnonzero(np.r_[True, np.diff(nearest) > 0])
            self.lists[term] = docs, starts, np.maximum.reduceat(self.values[docs], starts, axis=0)
        return self.lists[term]


class Best:
    """The best documents of one item so far."""

    def __init__(self, top: int):
        self.top, self.scores, self.doc_ids = top, np.empty(0, "i8"), np.empty(0, "i8")

    @property
    def least(self) -> int:
        """The score that a document must reach to get on the list."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.r_[self.scores, scores], np.r_[self.doc_ids, doc_ids]
        order = np.lexsort((doc_ids, -scores))[:self.top]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


def search_part(part: Part, item: Item, weights: np.ndarray, best: Best) -> int:
    """Put the documents of ``part`` on the item's list; returns how many were scored.

    The rarest terms come first: their documents raise the bar for the rest.
    """
    factors = weights[item.terms] * item.times
    done = np.zeros(len(part.doc_ids), bool)
    for term in item.terms[np.argsort(-weights[item.terms], kind="stable")].tolist():
        docs, starts, summary = part.clusters(term)
        if not len(docs):
            continue
        bound = summary[:, item.terms].astype("i8") @ factors
        open_ = np.repeat(bound >= best.least, np.diff(np.r_[starts, len(docs)]))
        docs = docs[open_]
        docs = docs[~done[docs]]
        done[docs] = True
        scores = part.values[docs[:, None], item.terms].astype("i8") @ factors
        good = scores >= best.least
        if good.any():
            best.add(scores[good], part.doc_ids[docs[good]])
    return int(done.sum())


def item_blocks(items: DataFrame, block_terms: int = BLOCK_TERMS) -> Iterator[tuple[list[bytes], list[Item]]]:
    """(vocabulary, items) in blocks of about ``block_terms`` distinct terms; ``items`` has number and text.

    Rows stream through the driver one partition at a time. Items without terms are left out.
    """
    places: defaultdict[bytes, int] = defaultdict()
    places.default_factory = places.__len__
    block = []
    for row in as_bytes(items, "number").toLocalIterator():
        if counts := Counter(terms_of(row["text"] or b"")):
            block.append(Item(row["number"], np.array([places[t] for t in counts]), np.array(list(counts.values()))))
        if len(places) >= block_terms:
            yield list(places), block
            places.clear()
            block = []
    if block:
        yield list(places), block


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc_id, n_terms, places, times): how often each document has each term of the vocabulary."""
    place = {t: i for i, t in enumerate(vocabulary)}

    def one(part: pa.RecordBatch) -> dict:
        lengths, places, times = [], [], []
        for text in texts_of(part):
            terms = terms_of(text)
            found = Counter([place[t] for t in terms if t in place])
            lengths.append(len(terms))
            places.append(list(found))
            times.append(list(found.values()))
        return {"doc_id": part.column("doc_id"), "n_terms": lengths,
                "places": pa.array(places, pa.list_(pa.int32())), "times": pa.array(times, pa.list_(pa.int32()))}

    return map_texts(as_bytes(docs, "doc_id"), one, "doc_id bigint, n_terms bigint, places array<int>, times array<int>")


def corpus_of(counts: DataFrame, terms: int) -> Corpus:
    """The corpus figures that scores depend on. Only figures of the vocabulary's ``terms`` come to the driver."""
    total = counts.agg(F.count_if(F.col("n_terms") > 0).alias("n"), F.sum("n_terms").alias("length")).first()
    holding = np.zeros(terms, "i8")
    for row in counts.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        holding[row["place"]] = row["count"]
    weights = [math.floor(1000 * math.log((2 * total["n"] + 2) / (2 * n + 1))) for n in holding.tolist()]
    return Corpus(total["n"], total["length"] or 1, np.array(weights, "i8"))


def item_groups(block: list[Item]) -> Iterator[tuple[np.ndarray, list[Item]]]:
    """(terms, items): items in groups of about ``GROUP_TERMS`` distinct terms, numbered by their place in ``terms``."""
    places: defaultdict[int, int] = defaultdict()
    places.default_factory = places.__len__
    group = []
    for item in block:
        group.append(item._replace(terms=np.array([places[t] for t in item.terms.tolist()])))
        if len(places) >= GROUP_TERMS or item is block[-1]:
            yield np.array(list(places)), group
            places.clear()
            group = []


def _parts(counts: pa.RecordBatch, corpus: Corpus, groups: list[tuple[np.ndarray, list[Item]]]) -> Iterator[tuple[Part, np.ndarray, list[Item]]]:
    """Index parts of some documents for each group of items, with the weights of the group's terms."""
    doc_ids = counts.column("doc_id").fill_null(np.iinfo("i8").max).to_numpy()
    places, times = (counts.column(c).flatten().to_numpy().astype("i8") for c in ("places", "times"))
    row = np.repeat(np.arange(len(doc_ids)), counts.column("places").value_lengths().to_numpy())
    longer = np.array([corpus.lengthening(n) for n in counts.column("n_terms").to_pylist()], "i8")
    values = 1_000_000_000 * times // (1000 * times + 12 * longer[row])
    for terms, items in groups:
        column = np.full(len(corpus.weights), -1)
        column[terms] = np.arange(len(terms))
        has = np.flatnonzero(column[places] >= 0)
        some, at = np.unique(row[has], return_inverse=True)
        step = max(1, PART_CELLS // len(terms))
        for start in range(0, len(some), step):
            inside = (at >= start) & (at < start + step)
            table = np.zeros((min(step, len(some) - start), len(terms)), "i4")
            table[at[inside] - start, column[places[has[inside]]]] = values[has[inside]]
            yield Part(doc_ids[some[start:start + step]], table), corpus.weights[terms], items


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of every row of ``items`` with a score above 0.

    A term weighs more the fewer documents have it; a document scores for each
    of the item's terms, repeats included, the more often it has the term and
    the shorter it is. Equal scores go by ascending doc_id, documents without
    one last. Exact copies of an item count once; items that share an id but
    not their text are ranked each on its own. Null texts have no terms.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "ranking")
    items.select("item_id", "text").distinct().withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{path}/items")
    numbered = spark.read.parquet(f"{path}/items")
    found = []
    for k, (vocabulary, block) in enumerate(item_blocks(numbered, block_terms)):
        term_counts(docs, vocabulary).write.option("compression", "zstd").parquet(f"{path}/terms-{k}")
        found.append(_search(spark.read.parquet(f"{path}/terms-{k}"), len(vocabulary), block, top))
        found[-1].write.parquet(f"{path}/found-{k}")
        found[-1] = spark.read.parquet(f"{path}/found-{k}")
    result = spark.createDataFrame([], "number bigint, doc_id bigint, score bigint")
    for part in found:
        result = result.union(part)
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(numbered.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")


def _search(counts: DataFrame, terms: int, block: list[Item], top: int) -> DataFrame:
    """(number, doc_id, score): every task's best documents for the items of a block."""
    corpus, groups = corpus_of(counts, terms), list(item_groups(block))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = {item.number: Best(top) for item in block}
        for batch in batches:
            for part, weights, items in _parts(batch, corpus, groups):
                for item in items:
                    search_part(part, item, weights, lists[item.number])
        for number, best in lists.items():
            ids = best.doc_ids
            yield pa.RecordBatch.from_pydict({
                "number": np.full(len(ids), number), "doc_id": pa.array(ids, mask=ids == np.iinfo("i8").max), "score": best.scores})

    return counts.where("size(places) > 0").mapInArrow(run, "number bigint, doc_id bigint, score bigint")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 20 of the ``documents`` table for each item of the ``benchmark`` table."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
