"""Bounded, repeatable samples of labelled documents for fitting a classifier."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import as_bytes


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> tuple[pd.DataFrame, float]:
    """At most ``rows_per_class`` texts of either class, and the share of class 1 in all labels.

    Which rows are taken depends on a hash of their ids only. Columns: text
    (bytes) and label. Rows without a label or a text are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    taken = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for k in (0, 1)]
    texts = as_bytes(docs, "doc_id").where("text is not null")
    sample = texts.join(F.broadcast(taken[0].union(taken[1])), "doc_id").toPandas()
    share = known.agg(F.avg("label")).first()[0]
    return sample.sort_values("doc_id", ignore_index=True), 0.5 if share is None else float(share)
