"""SentencePiece encoding that keeps, for every piece, its bytes in the original text.

The library encodes and decodes. The normalisation that comes before encoding
is followed here by longest-prefix matching in the model's compiled character
map, which records from which source bytes each normalised byte comes; piece
boundaries are projected back along that record.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from contrail.llm.text import as_bytes, map_texts
from contrail.sources.tables import read_table

MODEL_NAME = "piece_bpe_32k.model"
SPACE = "▁".encode()


class CharacterMap:
    """The replacements of a model's compiled character map.

    The map is a double-array trie over source bytes whose values are offsets
    into a pool of zero-ended replacements.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.pool = compiled[4 + size:]

    def longest(self, text: bytes, start: int) -> tuple[bytes, int] | None:
        """The replacement of the longest prefix of ``text[start:]`` in the map, and that prefix's length."""
        units, found = self.units, None
        if not units:
            return None
        node = self._child(units[0])
        for i in range(start, len(text)):
            node ^= text[i]
            unit = units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._child(unit)
            if unit >> 8 & 1:
                found = units[node] & 0x7FFFFFFF, i + 1 - start
        if found is None:
            return None
        return self.pool[found[0]:self.pool.index(b"\0", found[0])], found[1]

    @staticmethod
    def _child(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


class Encoder:
    """Encoding, decoding and byte spans for one SentencePiece model."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = proto.normalizer_spec
        self.suffix_space = proto.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.kept = sorted((p.piece.encode() for p in proto.pieces if p.type == kinds.USER_DEFINED), key=len, reverse=True)
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces], "i8")
        self.sizes[[i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN]] = -1

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it, and for each of its bytes, and its end, the source offset."""
        rules, out = self.rules, []
        if not self.map.units and not self.kept:
            source, data = np.arange(len(text)), np.frombuffer(text, "u1")
        else:
            at, sources = 0, []
            while at < len(text):
                new, size = self._step(text, at)
                out.append(new)
                sources += [at] * len(new)
                at += size
            source, data = np.array(sources, "i8"), np.frombuffer(b"".join(out), "u1")
        if rules.remove_extra_whitespaces:
            space = data == 32
            keep = ~(space & np.r_[True, space[:-1]]) if len(data) else space
            if len(data) and space[-1]:
                keep[len(data) - 1 - np.argmin(space[::-1]) + 1:] = False
            source, data = source[keep], data[keep]
        end = len(text)
        if not len(data):
            return b"", np.array([end])
        mark = SPACE if rules.escape_whitespaces else b" "
        wide = np.where(data == 32, len(mark), 1)
        source = np.repeat(source, wide)
        done = data.tobytes().replace(b" ", mark)
        if rules.add_dummy_prefix:
            if self.suffix_space:
                done, source = done + mark, np.r_[source, [end] * len(mark)]
            else:
                done, source = mark + done, np.r_[[source[0]] * len(mark), source]
        return done, np.r_[source, end]

    def _step(self, text: bytes, at: int) -> tuple[bytes, int]:
        for piece in self.kept:
            if text.startswith(piece, at):
                return piece, len(piece)
        if replaced := self.map.longest(text, at):
            return replaced
        size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
        return text[at:at + size], size

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids and the source offsets of their boundaries (one more than ids).

        Pieces of one source character that was replaced as a whole start at that character.
        """
        ids = np.array(self.library.encode(text), "i4")
        sizes = self.sizes[ids]
        if (unknown := sizes < 0).any():
            pieces = self.library.encode(text, out_type=str)
            sizes[unknown] = [len(pieces[i].encode()) for i in np.flatnonzero(unknown)]
        normal, source = self.normalise(text.encode())
        cuts = np.r_[0, np.cumsum(sizes)]
        if cuts[-1] != len(normal):
            raise ValueError("pieces do not add up to the normalised text")
        return ids, source[cuts]


@lru_cache(maxsize=2)
def _encoder(name: str) -> Encoder:
    with open(SparkFiles.get(name), "rb") as file:
        return Encoder(file.read())


def model_in(tokenizer_dir: str | None = None) -> str:
    """The path of the model file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_NAME)


def encode_documents(docs: DataFrame, model_path: str, decode: bool = True) -> DataFrame:
    """(doc_id, ids, starts, decoded) for every row of ``docs``.

    ``ids`` are the model's, without begin or end marks; ``starts`` has the byte
    at which each piece begins in the original text and last the text's length;
    ``decoded`` is the library's decoding of the ids, null unless ``decode``. A null text counts as
    empty. The model file is sent to the executors by Spark.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def one(part: pa.RecordBatch) -> dict:
        encoder = _encoder(name)
        texts = [(t or b"").decode("utf-8", "replace") for t in part.column("text").to_pylist()]
        done = [encoder.encode(t) for t in texts]
        return {"doc_id": part.column("doc_id"), "ids": pa.array([i for i, _ in done], pa.list_(pa.int32())),
                "starts": pa.array([s for _, s in done], pa.list_(pa.int64())),
                "decoded": pa.array([encoder.library.decode(i.tolist()) if decode else None for i, _ in done], pa.string())}

    return map_texts(as_bytes(docs, "doc_id"), one, "doc_id bigint, ids array<int>, starts array<bigint>, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts, digests and the byte at which each token begins, for the encoded and decoded ``documents`` table."""
    done = encode_documents(read_table(spark, data_dir, "documents"), model_in(tokenizer_dir))
    return done.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"), "starts")
