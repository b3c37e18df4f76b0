"""Aligns the tokens that two tokenizers give the same text.

Both token lists are cut wherever a token of each ends at the same byte. Tokens
of the same cut are linked, and each link is weighed by how many documents of
the corpus hold it, which makes a dictionary from one vocabulary to the other.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from contrail.llm.pieces import MODEL_NAME
from contrail.llm.subwords import BYTE_BPE_NAME, ByteTokenizer
from contrail.llm.text import as_bytes, map_texts, shuffle_parts, text_bytes
from contrail.session import scratch_path
from contrail.sources.tables import read_table

# Text bytes of one segment, whose links are counted together.
SEGMENT_BYTES = 4 << 20
# Characters of a text that are cut into words at a time.
SPAN_CHARS = 1 << 20
# Words that are encoded together.
SENTENCE_WORDS = 1000
# Words that are aligned at a time; each takes a few hundred bytes meanwhile.
ALIGNED_WORDS = 1 << 14

# A word ends before a space or line end that follows other text. Other white space (listed here: all of
# Unicode's) does not end a word, as pieces such as ";\r" go on into it.
_OTHER = "\t\x0b\x0c\r\x1c-\x1f\x85\xa0  -     　"
_WORD = re.compile(f"[ \n{_OTHER}]*[^ \n{_OTHER}]+(?:[{_OTHER}][ \n{_OTHER}]*[^ \n{_OTHER}]*)*|[ \n{_OTHER}]+")
_WORD_END = re.compile(f"(?<=[^ \n{_OTHER}])(?=[ \n])")

_SEGMENT = ("segment string, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "places binary, times binary, links array<bigint>, documents array<bigint>")
_ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
            "groups_sha256 string")


class Alignment(NamedTuple):
    """The alignment of a list of words: figures and groups (as text) per word, and the links of all words in order.

    A link has the A id in its upper and the B id in its lower half. ``broken``
    marks words whose bytes a tokenizer does not give back; they have no tokens.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray
    texts: list[str]
    broken: np.ndarray


def common_ends(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of A and of B end by each byte at which a token of both ends."""
    a = {end: i for i, end in enumerate(np.cumsum(sizes_a).tolist(), 1)}
    b = {end: i for i, end in enumerate(np.cumsum(sizes_b).tolist(), 1)}
    ends = sorted(a.keys() & b.keys())
    return np.array([a[e] for e in ends], "i8"), np.array([b[e] for e in ends], "i8")


class Vocabulary:
    """The bytes of a tokenizer's tokens, and their ids as text with either of two characters behind."""

    def __init__(self, token_bytes: list[bytes], inside: str, last: str):
        self.token_bytes = token_bytes
        self.sizes = np.array([len(t) for t in token_bytes], "i8")
        self.shown = np.array([f"{i}{end}" for i in range(len(token_bytes)) for end in (inside, last)], object)
        self.shown_sizes = np.array([len(x) for x in self.shown], "i8")

    def spell(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece model (B).

    Neither joins text across the start of a word, so words can be encoded one
    by one, and a word that a set of texts repeats only once.
    """

    def __init__(self, byte_path: str, piece_path: str):
        byte_tokenizer = ByteTokenizer(byte_path)
        self.encode_a = partial(byte_tokenizer.encode, special=False)
        self.encode_b = sentencepiece.SentencePieceProcessor(model_file=piece_path).encode
        with open(piece_path, "rb") as file:
            proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        kinds, rules = sentencepiece_model_pb2.ModelProto.SentencePiece, proto.normalizer_spec
        texts = [p.piece.replace("▁", " ") for p in proto.pieces]
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or any("\n" in t or _WORD_END.search(t) for t in texts):
            raise ValueError(f"{piece_path} changes its text or joins words")
        self.a = Vocabulary(byte_tokenizer.token_bytes, ",", "|")
        self.b = Vocabulary([bytes([int(t[3:-1], 16)]) if p.type == kinds.BYTE else t.encode() for t, p in zip(texts, proto.pieces)], ",", ";")
        self.lead = len(self.encode_b("\n"))

    def _encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """The ids of A and B; None if a tokenizer does not give the text's bytes back."""
        # a line end before the text keeps the model from joining it to the space that it puts before everything
        a, b = self.encode_a(text), self.encode_b("\n" + text)[self.lead:]
        return (a, b) if self.a.spell(a) == self.b.spell(b) == text.encode() else None

    def align(self, words: list[str]) -> Alignment:
        """Align every word, ``ALIGNED_WORDS`` at a time."""
        parts = [self._align(words[i:i + ALIGNED_WORDS]) for i in range(0, max(1, len(words)), ALIGNED_WORDS)]
        *figures, texts, broken = zip(*parts)
        return Alignment(*map(np.concatenate, figures), list(chain.from_iterable(texts)), np.concatenate(broken))

    def _align(self, words: list[str]) -> Alignment:
        """Align words together: all of them are cut at common ends in one go, as each word's end is one."""
        encoded, broken = [], np.zeros(len(words), bool)
        for start, end in _sentences(words):
            if whole := self._encode("".join(words[start:end])):
                encoded.append(whole)
                continue
            for i in range(start, end):
                if one := self._encode(words[i]):
                    encoded.append(one)
                broken[i] = one is None
        a, b = (np.fromiter(chain.from_iterable(x[k] for x in encoded), "i8") for k in (0, 1))
        word_ends = np.cumsum(np.where(broken, 0, [len(w.encode()) for w in words]))
        n_a, n_b = (np.diff(np.searchsorted(np.cumsum(v.sizes[ids]), word_ends, "right"), prepend=0) for v, ids in ((self.a, a), (self.b, b)))
        end_a, end_b = common_ends(self.a.sizes[a], self.b.sizes[b])
        size_a, size_b = np.diff(end_a, prepend=0), np.diff(end_b, prepend=0)
        start_a, start_b = end_a - size_a, end_b - size_b
        word = np.searchsorted(np.cumsum(n_a), end_a)
        n_groups = np.bincount(word, minlength=len(words))
        # every pair of tokens in a group
        group = np.repeat(np.arange(len(end_a)), size_a * size_b)
        pair = _runs(np.zeros(len(end_a), "i8"), size_a * size_b, np.arange(len(end_a)))
        links = a[start_a[group] + pair // size_b[group]] << 32 | b[start_b[group] + pair % size_b[group]]
        # the ids as text, in the order of the groups
        group_a, group_b = np.repeat(np.arange(len(end_a)), size_a), np.repeat(np.arange(len(end_a)), size_b)
        place_a, place_b = np.arange(len(a)) + start_b[group_a], np.arange(len(b)) + end_a[group_b]
        shown, width = np.empty(len(a) + len(b), object), np.zeros(len(a) + len(b) + 1, "i8")
        for vocabulary, ids, place, last in ((self.a, a, place_a, end_a), (self.b, b, place_b, end_b)):
            which = 2 * ids
            which[last - 1] += 1
            shown[place], width[place + 1] = vocabulary.shown[which], vocabulary.shown_sizes[which]
        text, ends = "".join(shown.tolist()), np.r_[0, np.cumsum(width)[np.cumsum(n_a + n_b)]].tolist()
        texts = [text[start:end - 1] if end > start else "" for start, end in zip(ends, ends[1:])]
        return Alignment(n_a, n_b, n_groups, _sums(size_a * size_b, n_groups), links, texts, broken)


@lru_cache(maxsize=2)
def _aligner(byte_name: str, piece_name: str) -> Aligner:
    return Aligner(SparkFiles.get(byte_name), SparkFiles.get(piece_name))


def words_of(text: str) -> Iterator[list[str]]:
    """The words of a text, white space included, for one span of it after the other."""
    start = 0
    while start < len(text):
        cut = _WORD_END.search(text, start + SPAN_CHARS)
        end = cut.start() if cut else len(text)
        yield _WORD.findall(text, start, end)
        start = end


def _ship(spark: SparkSession, *paths: str) -> list[str]:
    for path in paths:
        spark.sparkContext.addFile(path)
    return [os.path.basename(p) for p in paths]


def _numbered(texts: list[bytes | None]) -> tuple[list[np.ndarray], list[str]]:
    """Each text, after a space, as numbers of its words, and the distinct words; null and empty texts have none."""
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__
    coded = []
    for text in texts:
        spans = words_of(" " + text.decode("utf-8", "replace")) if text else []
        coded.append(np.concatenate([np.empty(0, "i8"), *(np.fromiter(map(number.__getitem__, s), "i8") for s in spans)]))
    return coded, list(number)


def token_groups(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(doc_id, groups) for every row of ``docs``: its aligned token ids as ``a1,a2|b1;a3|b2,b3``.

    Ids of A and B in order; empty without a text, and where a tokenizer does
    not give the text's bytes back.
    """
    names = _ship(docs.sparkSession, byte_path, piece_path)

    def one(part: pa.RecordBatch) -> dict:
        coded, words = _numbered(part.column("text").to_pylist())
        aligned = _aligner(*names).align(words)
        groups = ["" if aligned.broken[c].any() else ";".join([aligned.texts[i] for i in c.tolist()]) for c in coded]
        return {"doc_id": part.column("doc_id"), "groups": pa.array(groups, pa.string())}

    return map_texts(as_bytes(docs, "doc_id"), one, "doc_id bigint, groups string")


def _segments(docs: DataFrame, names: list[str]) -> DataFrame:
    """Aligned documents, one row each, in segments whose links are counted together.

    ``places`` are a document's distinct links, as places in the sorted links of
    its segment, and ``times`` how often it has them. The segment's links
    themselves are dealt over its rows as ``links``, with the number of its
    ``documents`` that hold them, so that no row grows with the segment.
    """
    def one(part: pa.RecordBatch) -> dict:
        coded, words = _numbered(part.column("text").to_pylist())
        aligned = _aligner(*names).align(words)
        coded = [c[:0] if aligned.broken[c].any() else c for c in coded]
        totals = [pa.array([x[c].sum() for c in coded], pa.int64()) for x in aligned[:4]]
        digests = [hashlib.sha256(";".join([aligned.texts[i] for i in c.tolist()]).encode()).hexdigest() if len(c) else "" for c in coded]
        links, place = np.unique(aligned.links, return_inverse=True)
        starts, documents = np.cumsum(aligned.n_links) - aligned.n_links, np.zeros(len(links), "i8")
        places, times = [], []
        for c in coded:
            own, often = np.unique(place[_runs(starts, aligned.n_links, c)], return_counts=True)
            documents[own] += 1
            places.append(own.astype("i4").tobytes())
            times.append(often.astype("i4").tobytes())
        # links that only broken texts have count nowhere
        dealt = [pa.array(np.array_split(x, len(coded)), pa.list_(pa.int64())) for x in (links, documents)]
        columns = [pa.array([uuid.uuid4().hex] * len(coded)), part.column("doc_id"), *totals, pa.array(digests, pa.string()),
                   pa.array(places, pa.binary()), pa.array(times, pa.binary()), *dealt]
        return {field.split()[0]: column for field, column in zip(_SEGMENT.split(", "), columns)}

    return map_texts(as_bytes(docs, "doc_id"), one, _SEGMENT, SEGMENT_BYTES)


def _sentences(words: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of words that can be encoded in one go: a word that ends in white space is the last of its range."""
    start = 0
    for end, word in enumerate(words, 1):
        if end - start == SENTENCE_WORDS or end == len(words) or word[-1].isspace():
            yield start, end
            start = end


def _runs(starts: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The places ``starts[i] .. starts[i] + sizes[i]`` of every ``i`` in ``chosen``, one run after the other."""
    lengths = sizes[chosen]
    return np.arange(lengths.sum()) + np.repeat(starts[chosen] - (np.cumsum(lengths) - lengths), lengths)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; runs may be empty."""
    upto, ends = np.r_[0, np.cumsum(values)], np.cumsum(lengths)
    return upto[ends] - upto[ends - lengths]


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Alignment figures for every row of ``docs``.

    ``n_a``, ``n_b``: tokens of either tokenizer; ``n_groups``: cuts between
    common ends; ``n_links``: pairs of tokens in the same group. A link's count
    is the number of documents that hold its pair of ids. ``count_sum`` adds the
    counts of all links and ``n_best`` counts links whose pair has the highest
    count of its A id, ties included. ``groups_sha256`` is the digest of
    ``token_groups``, empty without tokens. Null and empty texts, and those
    whose bytes a tokenizer does not give back, have no tokens.
    """
    spark = docs.sparkSession
    parts, path = shuffle_parts(spark, text_bytes(docs)), scratch_path(spark, "aligned")
    _segments(docs, _ship(spark, byte_path, piece_path)).write.option("compression", "zstd").parquet(path)
    segments = spark.read.parquet(path)
    held = segments.select("segment", F.explode(F.arrays_zip("links", "documents")).alias("x")).select(
        "segment", F.col("x.links").alias("link"), F.col("x.documents").alias("documents"))
    counts = held.groupBy("link").agg(F.sum("documents").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("link", 32)))
    counts = counts.withColumn("best", F.col("count") == highest)
    counted = held.select(F.col("segment").alias("held_by"), "link").join(counts, "link")

    def judge(segment: pa.Table, counted: pa.Table) -> pa.Table:
        counted = counted.sort_by("link")
        places, times = (np.frombuffer(b"".join(segment.column(k).to_pylist()), "i4") for k in ("places", "times"))
        sizes = pc.binary_length(segment.column("places")).to_numpy() // 4
        for name, source in (("n_best", "best"), ("count_sum", "count")):
            of_link = counted.column(source).to_numpy().astype("i8")
            segment = segment.append_column(name, pa.array(_sums(of_link[places] * times, sizes)))
        return segment.select([field.split()[0] for field in _ALIGNED.split(", ")])

    return segments.drop("links", "documents").repartition(parts, "segment").groupBy("segment").cogroup(
        counted.repartition(parts, "held_by").groupBy("held_by")).applyInArrow(judge, _ALIGNED)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of the ``documents`` table align."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, data_dir, "documents"),
                           os.path.join(folder, BYTE_BPE_NAME), os.path.join(folder, MODEL_NAME))
