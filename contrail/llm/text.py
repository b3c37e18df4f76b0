"""Helpers shared by the text operators: running whole texts through Python in
slices of bounded size, and the two hashes the operators agree on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import scratch_path, shared_dir

# Text bytes that one call of a slice function gets; a longer text comes alone.
SLICE_BYTES = 2 << 20
# Bytes that one task gets when texts, or what is made of them, are shuffled.
TASK_BYTES = 256 << 20
# Rows of a few numbers that a join may send to every executor.
BROADCAST_ROWS = 2_000_000


def as_bytes(docs: DataFrame, *keys: str, text: str = "text") -> DataFrame:
    """``keys`` and the text as UTF-8 bytes in a column ``text``; other columns go."""
    return docs.select(*keys, F.col(text).cast("binary").alias("text"))


def text_slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``limit`` text bytes each."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes, dtype="i8") - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str,
              limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to slices of ``df`` (which has a binary column ``text``).

    It returns a dict of equally long columns named as in ``schema``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit):
                yield pa.RecordBatch.from_pydict(function(part))

    return df.mapInArrow(run, schema)


def text_bytes(docs: DataFrame) -> int:
    """The size of all texts of ``docs`` in UTF-8."""
    return docs.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0


def shuffle_parts(spark: SparkSession, size: int) -> int:
    """How many tasks to deal ``size`` bytes to: the session's number, more once they would get over ``TASK_BYTES``."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + size // TASK_BYTES)


def texts_of(part: pa.RecordBatch) -> list[bytes]:
    """The texts of a slice, null as empty."""
    return [x or b"" for x in part.column("text").to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return hash_array(column, categorize=False)


def numbered_copy(docs: DataFrame, label: str) -> DataFrame:
    """``docs`` stored as (row_id, document): a number for each row, also where ids repeat or are missing, and its columns."""
    path = scratch_path(docs.sparkSession, label)
    docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("document")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def sized(rows: DataFrame) -> DataFrame:
    """Narrow ``rows``, stored and counted; joins broadcast them if there are at most ``BROADCAST_ROWS``."""
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def without_rows(copy: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of a ``numbered_copy`` whose row_id is not in ``dropped``. Few dropped rows move no text."""
    return copy.join(sized(dropped.select("row_id")), "row_id", "left_anti").select("document.*")


def rewrite_documents(docs: DataFrame, function: Callable[[list[str | None]], list], limit: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with its texts changed or some rows left out, all other columns as they are.

    ``function`` gets the texts of a slice and returns a new text, or for a
    filter True or False, for each. No row is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit):
                at = part.schema.get_field_index("text")
                done = function(part.column(at).to_pylist())
                if isinstance(done[0], bool):
                    yield part.filter(pa.array(done))
                else:
                    yield part.set_column(at, part.schema.field(at), pa.array(done, part.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
