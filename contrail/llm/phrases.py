"""Benchmark decontamination with a distributed positional inverted index.

``build_index`` stores, for segments of documents, every term's positions.
``find_matches`` looks test items up in it: per segment, the posting lists of
an item's terms are intersected from the rarest on, each shifted by the term's
offset, so most items are done after one lookup.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas import factorize
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import as_bytes, map_texts, numbered_copy, without_rows
from contrail.session import scratch_path
from contrail.sources.tables import read_table

# Words: runs of ASCII digits, lower-case letters and all non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW_WORDS = 13
# Test texts looked up in one pass over the index, in characters.
BLOCK_CHARS = 4_000_000
_LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text: str | None) -> list[str]:
    """The words of a text after lower-casing A-Z; none for null."""
    return WORD.findall(text.translate(_LOWER)) if text else []


def build_index(docs: DataFrame) -> DataFrame:
    """Store and return the positional index of ``docs`` (doc_id, text).

    One row per segment of documents: a key, their ids, where each starts in the
    segment's run of word positions (documents are one position apart, so no
    phrase crosses from one to the next), the distinct terms, and per
    term its ascending positions.
    """
    def segment(part: pa.RecordBatch) -> dict:
        words, starts, lengths = [], [], []
        for text in part.column("text").to_pylist():
            found = words_of(text.decode("utf-8", "replace") if text else None)
            starts.append(len(words))
            lengths.append(len(found))
            words += found
            words.append("")
        column = np.empty(len(words), dtype=object)
        column[:] = words
        codes, terms = factorize(column)
        order = np.argsort(codes, kind="stable").astype("i4")
        ends = np.cumsum(np.bincount(codes, minlength=len(terms))).astype("i4")
        return {"segment": [uuid.uuid4().hex], "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "starts": [starts], "lengths": [lengths], "terms": ["\n".join(terms)], "ends": [ends.tobytes()], "positions": [order.tobytes()]}

    schema = ("segment string, doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>, "
              "terms string, ends binary, positions binary")
    path = scratch_path(docs.sparkSession, "postings")
    map_texts(as_bytes(docs, "doc_id"), segment, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


class Postings:
    """The posting lists of one index segment."""

    def __init__(self, row: dict, vocabulary: pa.Array):
        self.doc_ids, self.starts, self.lengths = row["doc_ids"], np.array(row["starts"]), row["lengths"]
        terms = pa.array(row["terms"].split("\n"))
        at = pc.index_in(vocabulary, value_set=terms)
        self._at = {w: i for w, i in zip(vocabulary.to_pylist(), at.to_pylist()) if i is not None}
        self._ends = np.frombuffer(row["ends"], "i4")
        self._positions = np.frombuffer(row["positions"], "i4")

    def __contains__(self, term: str) -> bool:
        return term in self._at

    def __getitem__(self, term: str) -> np.ndarray:
        i = self._at[term]
        return self._positions[self._ends[i - 1] if i else 0:self._ends[i]]

    def rarest_first(self, words: list[str]) -> list[tuple[int, str]] | None:
        """(offset, word) by rising number of positions; None if a word is absent."""
        if not all(w in self._at for w in words):
            return None
        return sorted(enumerate(words), key=lambda x: len(self[x[1]]))

    def phrase(self, words: list[str]) -> np.ndarray:
        """Positions at which ``words`` stand one after the other."""
        order = self.rarest_first(words)
        if not order:
            return np.empty(0, "i8")
        starts = self[order[0][1]].astype("i8") - order[0][0]
        for offset, word in order[1:]:
            if not len(starts):
                break
            starts = starts[_member(starts + offset, self[word])]
        return starts

    def near(self, words: list[str], slack: int) -> np.ndarray:
        """Positions of the rarest word that have all other words of the item within
        ``len(words) + slack`` positions to either side, in the same document."""
        order = self.rarest_first(words)
        if not order:
            return np.empty(0, "i8")
        at, reach = self[order[0][1]].astype("i8"), len(words) + slack
        doc = np.searchsorted(self.starts, at, "right") - 1
        low = np.maximum(at - reach, self.starts[doc])
        high = np.minimum(at + reach, self.starts[doc] + np.array(self.lengths)[doc] - 1)
        for _, word in order[1:]:
            other = self[word]
            near = np.searchsorted(other, high, "right") > np.searchsorted(other, low, "left")
            at, low, high = at[near], low[near], high[near]
        return at


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return among[at] == values


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[str | None, list[str]]]]:
    """The test items as (item_id as text, words), in blocks of bounded size.

    Items without words are left out, those without an id are not. Rows stream through the driver one
    partition at a time, and a block is let go before the next one is read. At
    least one block comes, an empty one if there are no items.
    """
    block, held, full = [], 0, False
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if words := words_of(row["text"]):
            block.append((row["item_id"], words))
            held += len(row["text"])
        if held >= block_chars:
            full = True
            yield block
            block, held = [], 0
    if block or not full:
        yield block


def find_matches(index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                 slack: int | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, n_words, item_ids, spans) for every indexed document.

    ``spans`` holds the hit word ranges as structs (start, end), end exclusive.
    Every run of ``window_words`` consecutive words of an item is searched as an
    exact phrase; a shorter item is one phrase. With ``slack`` each whole item
    is searched by proximity instead: its words in any order, within its length
    plus ``slack`` of its rarest word, which is the span returned. The finds of
    each block of items are stored before the next block is read.
    """
    schema = ("row string, doc_id bigint, n_words bigint, item_ids array<string>, "
              "spans array<struct<start: bigint, end: bigint>>")
    pairs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def search(block: list[tuple[str, list[str]]]) -> DataFrame:
        vocabulary = pa.array(sorted({w for _, words in block for w in words}), pa.string())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1).to_pylist()[0]
                    items_of, spans_of = _search_segment(Postings(row, vocabulary), block, window_words, slack)
                    docs = range(len(row["doc_ids"]))
                    yield pa.RecordBatch.from_pydict({
                        "row": [f"{row['segment']}:{i}" for i in docs],
                        "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_words": pa.array(row["lengths"], pa.int64()),
                        "item_ids": pa.array([items_of.get(i, []) for i in docs], pa.list_(pa.string())),
                        "spans": pa.array([spans_of.get(i, []) for i in docs], pairs)})

        return index.mapInArrow(run, schema)

    path, searches = scratch_path(index.sparkSession, "matches"), 0
    for block in item_blocks(items, block_chars):
        search(block).write.mode("append").parquet(path)
        searches += 1
        del block
    found = index.sparkSession.read.schema(schema).parquet(path)
    if searches == 1:
        return found.drop("row")
    merged = found.groupBy("row", "doc_id", "n_words").agg(
        F.flatten(F.collect_list("item_ids")).alias("item_ids"), F.flatten(F.collect_list("spans")).alias("spans"))
    return merged.drop("row")


def _search_segment(postings: Postings, block: list[tuple[str, list[str]]], window_words: int,
                    slack: int | None) -> tuple[dict[int, list], dict[int, list]]:
    """Items and hit spans by the document's place in the segment."""
    items_of, spans_of = defaultdict(list), defaultdict(list)
    for item_id, words in block:
        if slack is not None:
            starts, length = postings.near(words, slack), 1
        else:
            length = min(window_words, len(words))
            known = [w in postings for w in words]
            starts = [postings.phrase(words[i:i + length]) for i in range(len(words) - length + 1)
                      if all(known[i:i + length])]
            starts = np.unique(np.concatenate(starts)) if starts else np.empty(0, "i8")
        if not len(starts):
            continue
        docs = np.searchsorted(postings.starts, starts, "right") - 1
        new = np.flatnonzero(np.r_[True, (np.diff(starts) > length) | (np.diff(docs) > 0)])
        last = np.r_[new[1:], len(starts)] - 1
        for doc, start, end in zip(docs[new].tolist(), starts[new].tolist(), (starts[last] + length).tolist()):
            first = int(postings.starts[doc])
            spans_of[doc].append({"start": start - first, "end": end - first})
            if item_id not in items_of[doc][-1:]:
                items_of[doc].append(item_id)
    return items_of, spans_of


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, item_ids, spans, contaminated) per document.

    A word is hit if it lies in an occurrence of any window of any item;
    ``contaminated`` marks documents with hits in at least a twentieth of their
    words. Null texts have no words. Every row of ``docs`` gives one row, also
    where rows or ids repeat; an empty item table marks nothing. Items without
    an id are searched too and count together as one, a null among ``item_ids``.
    """
    found = find_matches(build_index(docs), items, window_words)
    hit = F.expr("""aggregate(array_sort(spans), struct(0L AS hit, 0L AS upto),
        (s, x) -> struct(s.hit + greatest(0L, x.end - greatest(x.start, s.upto)), greatest(s.upto, x.end)),
        s -> s.hit)""")
    ids = F.array_sort(F.array_distinct("item_ids"))
    found = found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(ids).cast("bigint").alias("n_items"),
                         ids.alias("item_ids"), "spans")
    return found.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the rows that are contaminated by ``items``, each judged by itself, whatever its id."""
    copy = numbered_copy(docs, "decontamination")
    found = contamination(copy.select(F.col("row_id").alias("doc_id"), "document.text"), items, window_words)
    return without_rows(copy, found.where("contaminated").select(F.col("doc_id").alias("row_id")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of the ``documents`` table by the ``benchmark`` items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated", "spans")
