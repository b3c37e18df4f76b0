"""Packs tokenised documents into training sequences of a fixed length.

Only documents longer than a sequence are cut. Each piece goes into the open
sequence for which the sum of the squared numbers of open sequences, counted
by the room left in them, becomes smallest: that keeps all kinds of gaps on
offer, so later pieces find one that fits exactly.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.subwords import BYTE_BPE_NAME, shipped_tokenizer
from contrail.llm.text import as_bytes, map_texts, shuffle_parts, text_bytes
from contrail.sources.tables import read_table

SEQUENCE_TOKENS = 1024
# The token that ends every document.
END_ID = 2
# Text bytes that are packed together; each such pile leaves a sequence or two partly empty.
PILE_BYTES = 32 << 20

_PIECES = "doc_id bigint, pile bigint, piece int, start bigint, length bigint, ids binary"
_PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"


def place(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it for each piece; ``lengths`` must not rise and not exceed ``capacity``.

    A new sequence is opened only for a piece that fits into no open one.
    """
    count = np.zeros(capacity + 1, "i8")  # open sequences by room left
    with_room = defaultdict(list)
    sequence, offset, opened = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8"), 0
    for i, size in enumerate(lengths.tolist()):
        now, after = count[size:], count[:capacity + 1 - size]
        # what the sum of squares changes by, for every room that an open sequence may have now
        change = 1 - 2 * now + np.where(np.arange(len(after)) > 0, 1 + 2 * after, 0)
        change[now == 0] = np.iinfo("i8").max
        left = int(change.argmin())
        if now[left]:
            room = left + size
            chosen = with_room[room].pop()
            count[room] -= 1
        else:
            room, left, chosen = capacity, capacity - size, opened
            opened += 1
        sequence[i], offset[i] = chosen, capacity - room
        if left:
            with_room[left].append(chosen)
            count[left] += 1
    return sequence, offset


def cut_points(tokens: int, capacity: int = SEQUENCE_TOKENS) -> list[int]:
    """Where the pieces of a document begin, and its end: full sequences after a first piece that may be shorter."""
    return [0, *range((tokens - 1) % capacity + 1, tokens + 1, capacity)]


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   pile_bytes: int = PILE_BYTES) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset), one row per piece of every row of ``docs``.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers,
    ``start`` counts the document's tokens before it, and ``offset`` is its
    place in the sequence. The pieces of a sequence follow each other without
    gaps from 0. A null or empty text is the end token alone; rows with the same
    doc_id are documents of their own, as are rows without one. Documents are
    dealt to piles by a hash of id and text, and each pile is packed by itself.
    """
    spark = docs.sparkSession
    total = text_bytes(docs)
    piles = 1 + total // pile_bytes
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def tokenise(part: pa.RecordBatch) -> dict:
        encode = shipped_tokenizer(name).encode
        out = {k: [] for k in ("doc_id", "pile", "piece", "start", "length", "ids")}
        for doc_id, deal, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "deal", "text"))):
            ids = np.array([*encode((text or b"").decode("utf-8", "replace")), end_id], "<u4")
            cuts = cut_points(len(ids), capacity)
            for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                for key, value in zip(out, (doc_id, (deal + piece) % piles, piece, start, end - start, ids[start:end].tobytes())):
                    out[key].append(value)
        return {"doc_id": pa.array(out["doc_id"], pa.int64()), "pile": out["pile"], "piece": pa.array(out["piece"], pa.int32()),
                "start": out["start"], "length": out["length"], "ids": pa.array(out["ids"], pa.binary())}

    def pack(pile: pa.Table) -> pa.Table:
        order = pc.sort_indices(pile, [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids", "ascending")])
        pile = pile.take(order)
        sequence, offset = place(pile.column("length").to_numpy(), capacity)
        named = pile.column("pile").to_numpy() << 32 | sequence
        return pile.drop_columns("pile").append_column("sequence_id", pa.array(named)).append_column("offset", pa.array(offset))

    keyed = docs.withColumn("deal", F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 40) - 1)))
    pieces = map_texts(as_bytes(keyed, "doc_id", "deal"), tokenise, _PIECES)
    return pieces.repartition(min(piles, shuffle_parts(spark, total)), "pile").groupBy("pile").applyInArrow(pack, _PLACED)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the pieces of the ``documents`` table stand in training sequences, with a checksum of their ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_BPE_NAME)
    packed = pack_documents(read_table(spark, data_dir, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
