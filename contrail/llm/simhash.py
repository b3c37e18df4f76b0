"""Near-duplicate documents by SimHash: every pair of fingerprints within a
small number of differing bits is found, by exact comparison in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.text import as_bytes, map_texts, numbered_copy, texts_of, without_rows
from contrail.session import scratch_path
from contrail.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints in a tile; two tiles meet in one task.
TILE = 32_768
# Fingerprints in a run, the unit that is compared or skipped inside a task.
RUN = 256

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are separated by ASCII white space and A-Z is lower-cased. A bit is
    set if it is set in over half of the shingles' XXH64 hashes. A text shorter
    than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = min(shingle_words, len(words)) - 1
    starts = [0, *(ends[: len(words) - 1 - last] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts, ends[last:].tolist())], dtype=">u8")
    bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype="i8") > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id") -> DataFrame:
    """(``key``, fingerprint as a signed 64-bit integer), one row per document, stored."""
    def one(part: pa.RecordBatch) -> dict:
        prints = np.array([fingerprint(t, shingle_words) for t in texts_of(part)], dtype="u8")
        return {key: part.column(key), "fingerprint": prints.view("i8")}

    path = scratch_path(docs.sparkSession, "simhash")
    map_texts(as_bytes(docs, key), one, f"{key} bigint, fingerprint bigint").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def fingerprint_groups(prints: DataFrame, key: str, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component, first): the smallest fingerprint reachable from each, and the smallest ``key`` of its rows.

    Fingerprints are linked if they differ in at most ``max_bits`` bits. Equal ones are compared once.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    component = connected_components(close_pairs(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(component, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in at most ``max_bits`` bits. A null text counts as empty. Rows
    without a doc_id link others like any row; ``component_id`` is null only if
    no row of the component has a doc_id.
    """
    prints = fingerprints(docs, shingle_words)
    groups = fingerprint_groups(prints, "doc_id", max_bits)
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    # The second key makes the join deal both sides anew, so that Spark can split a fingerprint with many documents.
    ones = F.bit_count("fingerprint").alias("ones")
    named = groups.join(names, "component").select("fingerprint", ones, "component_id")
    return prints.withColumn("ones", ones).join(named, ["fingerprint", "ones"]).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, whatever their ids: the first in the table's order."""
    copy = numbered_copy(docs, "near-duplicates")
    prints = fingerprints(copy.select("row_id", "document.text"), shingle_words, "row_id")
    first = fingerprint_groups(prints, "row_id", max_bits).groupBy("component").agg(F.min("first").alias("row_id"))
    return without_rows(copy, prints.join(first, "row_id", "left_anti"))


def close_pairs(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most ``max_bits`` bits.

    Fingerprints are packed into tiles by their number of set bits; a pair of
    tiles is compared only if these numbers differ by at most ``max_bits``. Each
    comparison returns the links that join its groups, not all pairs in them,
    so the components are those of all close pairs.
    """
    counted = distinct.withColumn("ones", F.bit_count("fingerprint"))
    rows = {r["ones"]: r["n"] for r in counted.groupBy("ones").agg(F.count("*").alias("n")).collect()}
    chunks = F.array(*[F.lit(-(-rows.get(k, 0) // TILE)) for k in range(65)])
    tiles = counted.withColumn(
        "chunk", F.pmod(F.xxhash64("fingerprint"), F.greatest(F.lit(1), chunks[F.col("ones")])).cast("int")
    ).groupBy("ones", "chunk").applyInPandas(_pack, "ones int, chunk int, fingerprints binary")
    partner = F.explode(F.sequence(F.greatest(F.lit(0), F.col("ones") - max_bits),
                                   F.least(F.lit(64), F.col("ones") + max_bits)))
    own = F.struct("ones", "chunk")
    met = (
        tiles.withColumn("other_ones", partner)
        .where(chunks[F.col("other_ones")] > 0)
        .withColumn("other_chunk", F.explode(F.sequence(F.lit(0), chunks[F.col("other_ones")] - 1)))
        .withColumn("other", F.struct(F.col("other_ones").alias("ones"), F.col("other_chunk").alias("chunk")))
        .select(F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"), "fingerprints")
    )

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_links(*(np.frombuffer(x, "u8") for x in pair["fingerprints"].iloc[[0, -1]]), max_bits), columns=["a", "b"])

    return met.groupBy("low", "high").applyInPandas(compare, "a bigint, b bigint")


def _pack(tile: pd.DataFrame) -> pd.DataFrame:
    prints = tile["fingerprint"].to_numpy("i8").view("u8")
    order = np.lexsort(_quarter_counts(prints)[::-1])
    return pd.DataFrame({"ones": tile["ones"].iloc[:1], "chunk": tile["chunk"].iloc[:1],
                         "fingerprints": [prints[order].tobytes()]})


def _quarter_counts(prints: np.ndarray) -> np.ndarray:
    """Set bits in each 16-bit quarter; their differences add up to no more than the differing bits."""
    return np.bitwise_count(prints.view("u2").reshape(-1, 4)).T.astype("i2")


def _run_bounds(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts, starts = _quarter_counts(prints), np.arange(0, len(prints), RUN)
    return np.minimum.reduceat(counts, starts, axis=1), np.maximum.reduceat(counts, starts, axis=1)


def _links(left: np.ndarray, right: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the close pairs between two tiles (or inside one)."""
    (low_l, high_l), (low_r, high_r) = _run_bounds(left), _run_bounds(right)
    gaps = np.maximum(0, np.maximum(low_l[:, :, None] - high_r[:, None, :], low_r[:, None, :] - high_l[:, :, None]))
    root = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    for i, j in np.argwhere(gaps.sum(axis=0) <= max_bits):
        a, b = left[i * RUN:(i + 1) * RUN], right[j * RUN:(j + 1) * RUN]
        near = np.bitwise_count(a[:, None] ^ b[None, :]) <= max_bits
        rows = np.flatnonzero(near.any(axis=1))
        if not len(rows):
            continue
        ids_a, ids_b = a.view("i8"), b.view("i8")
        roots_a = np.array([find(x) for x in ids_a.tolist()])
        roots_b = np.array([find(x) for x in ids_b.tolist()])
        while len(pairs := np.argwhere(near & (roots_a[:, None] != roots_b[None, :]))):
            # one open pair of each row, then look again at what is still apart
            for x, y in pairs[np.unique(pairs[:, 0], return_index=True)[1]].tolist():
                u, v = find(int(ids_a[x])), find(int(ids_b[y]))
                if u != v:
                    root[max(u, v)] = min(u, v)
                    yield int(ids_a[x]), int(ids_b[y])
            roots_a = np.array([find(x) for x in ids_a.tolist()])
            roots_b = np.array([find(x) for x in ids_b.tolist()])


def document_groups(spark, data_dir: str) -> DataFrame:
    """SimHash groups of the ``documents`` table, fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
