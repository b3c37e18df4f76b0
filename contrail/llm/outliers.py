"""Quality rules: documents whose text statistics are outliers for their
language and source, by robust multivariate distance."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import as_bytes, map_texts, texts_of
from contrail.session import scratch_path, shared_dir
from contrail.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\x0b\x0c\r"
_NOT_COUNTED = _SPACE + bytes(range(0x80, 0xC0))  # white space and UTF-8 continuation bytes

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# The transformed statistics, each with the spread below which differences do
# not count: clean text has almost no symbols or repeats, and a single one must
# not make a document an outlier.
FEATURES = {
    "length": ("ln(1 + n_words)", 1.0),
    "word_length": ("ln(1 + word_chars / greatest(n_words, 1))", 0.15),
    "symbols": ("sqrt(n_symbols / greatest(n_words, 1))", 0.1),
    "dup_lines": ("sqrt(n_dup_lines / greatest(n_words, 1))", 0.05),
    "repeats": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.1),
}
# Squared distance beyond which a document is rejected: the 1 - 1e-7 quantile
# of chi-squared with five degrees of freedom.
CUTOFF = 41.7
# Share of a group's rows that the estimate rests on.
SUPPORT = 0.75
# Estimates are broadcast up to this number of cells, about 20 MB.
BROADCAST_CELLS = 50_000
# Groups with fewer rows share one estimate per language, then one for all. From
# this size on an estimate of five features gives the verdicts of a large group.
GROUP_ROWS = 30


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """The values of ``STATISTICS`` for one text. Words are separated by ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    triples = list(zip(words, words[1:], words[2:]))
    if len(set(triples)) < len(triples):
        times, reach = Counter(triples), 0
        for i, triple in enumerate(triples):
            if times[triple] > 1:
                repeated += i + 3 - max(i, reach)
                reach = i + 3
    return (len(words), len(text.translate(None, _NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def add_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) with the columns of ``STATISTICS``; null texts count as empty."""
    def one(part: pa.RecordBatch) -> dict:
        values = np.array([text_statistics(t) for t in texts_of(part)], dtype="i8").reshape(-1, len(STATISTICS))
        return {k: part.column(k) for k in ("doc_id", "lang", "source")} | dict(zip(STATISTICS, values.T))

    schema = "doc_id bigint, lang string, source string, " + ", ".join(f"{k} bigint" for k in STATISTICS)
    return map_texts(as_bytes(docs, "doc_id", F.col("lang").cast("string").alias("lang"),
                              F.col("source").cast("string").alias("source")), one, schema)


def _small(cells: DataFrame, counted: DataFrame) -> DataFrame:
    """``cells`` with a broadcast hint if ``counted``, which has at least as many rows, is small."""
    return F.broadcast(cells) if counted.count() <= BROADCAST_CELLS else cells


def _distance(names: list[str]) -> Column:
    """Squared length of the whitened, centred feature vector."""
    parts = []
    for i in range(len(names)):
        row = [(F.col(names[j]) - F.col("centre")[j]) * F.col("whiten")[i * len(names) + j] for j in range(i + 1)]
        parts.append(F.pow(sum(row[1:], row[0]), 2))
    return sum(parts[1:], parts[0])


def robust_estimates(rows: DataFrame, floors: dict[str, float], support: float = SUPPORT,
                     tolerance: float = 1e-3) -> DataFrame:
    """(cell, centre, whiten): a minimum-covariance-determinant estimate per cell.

    Starts from medians and median deviations, then repeats concentration steps:
    keep the ``support`` share of rows nearest to the centre, and take mean and
    covariance of those. A cell takes a step only if the logarithm of its
    determinant falls by more than ``tolerance``, and the steps end when none
    does. Every step aggregates all rows in Spark; a cell is never
    gathered in one task. ``floors`` are added to the diagonal as least spreads.
    """
    names = list(floors)
    least = np.array([floors[k] for k in names])
    size = len(names)

    def solve(batches):
        for cells in batches:
            centres, whitens, determinants = [], [], []
            for moments in cells[["n", "sums", "products"]].itertuples(index=False):
                mean = np.array(moments.sums) / moments.n
                upper = np.zeros((size, size))
                upper[np.triu_indices(size)] = np.array(moments.products) / moments.n
                square = upper + np.triu(upper, 1).T - np.outer(mean, mean)
                lower = np.linalg.cholesky((square + square.T) / 2 + np.diag(least ** 2))
                centres.append(mean)
                whitens.append(np.linalg.inv(lower).ravel())
                determinants.append(2 * np.log(np.diag(lower)).sum())
            yield pd.DataFrame({"cell": cells["cell"], "centre": centres, "whiten": whitens, "log_det": determinants})

    middle = rows.groupBy("cell").agg(*[F.percentile_approx(k, 0.5).alias(f"m_{k}") for k in names])
    middle = middle.checkpoint()
    spread = rows.join(_small(middle, middle), "cell").groupBy("cell").agg(
        *[F.percentile_approx(F.abs(F.col(k) - F.col(f"m_{k}")), 0.5).alias(f"d_{k}") for k in names])
    diagonal = [F.lit(1.0) / F.sqrt(F.pow(1.4826 * F.col(f"d_{k}"), 2) + floors[k] ** 2) if i == j else F.lit(0.0)
                for i, k in enumerate(names) for j in range(size)]
    estimate = middle.join(spread, "cell").select(
        "cell", F.array(*[F.col(f"m_{k}").cast("double") for k in names]).alias("centre"),
        F.array(*diagonal).alias("whiten"), F.lit(float("inf")).alias("log_det")).checkpoint()
    products = [F.sum(F.col(names[i]) * F.col(names[j])) for i in range(size) for j in range(i, size)]
    while True:
        near = rows.join(_small(estimate, estimate), "cell").withColumn("distance", _distance(names))
        limit = near.groupBy("cell").agg(F.percentile_approx("distance", support, 1000).alias("limit"))
        moments = near.join(_small(limit, estimate), "cell").where("distance <= limit").groupBy("cell").agg(
            F.count("*").alias("n"), F.array(*[F.sum(k) for k in names]).alias("sums"), F.array(*products).alias("products"))
        better = moments.mapInPandas(solve, "cell string, centre array<double>, whiten array<double>, log_det double")
        old = estimate.select("cell", F.struct("centre", "whiten", "log_det").alias("old"))
        fell = F.col("old.log_det") - F.col("log_det") > tolerance
        step = better.join(old, "cell").select("cell", fell.alias("fell"), F.when(
            fell, F.struct("centre", "whiten", "log_det")).otherwise(F.col("old")).alias("e")).checkpoint()
        if step.where("fell").isEmpty():
            return estimate.drop("log_det")
        estimate = step.select("cell", "e.*")


def judge(docs: DataFrame, cutoff: float = CUTOFF, support: float = SUPPORT, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(doc_id, the ``STATISTICS``, base_failed, distance, kept) for every row of ``docs``.

    ``base_failed``: under 50 words, or over half of the words repeat. Others
    are rejected if their squared distance from the robust centre of their
    language and source exceeds ``cutoff``. Documents that fail the base rules
    take no part in the estimates. Null languages and sources are groups of
    their own; groups under ``group_rows`` rows are judged by the estimate of
    their language, and small languages by that of all documents, however few
    these are.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    path = scratch_path(spark, "statistics")
    add_statistics(docs).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    rows = rows.withColumns({k: F.expr(e).cast("double") for k, (e, _) in FEATURES.items()})
    # with null fields written out, a group without a source is not the key of its language
    nulls = {"ignoreNullFields": "false"}
    language = F.to_json(F.struct("lang"), nulls)
    group = F.to_json(F.struct("lang", "source"), nulls)
    passed = rows.where("NOT base_failed")
    sizes = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
    levels = sizes.select(F.explode(F.array(group, language, F.lit("all"))).alias("cell"), "n")
    large = levels.groupBy("cell").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= group_rows) | (F.col("cell") == "all")).select("cell").checkpoint()
    floors = {k: floor for k, (_, floor) in FEATURES.items()}
    levelled = passed.select(F.explode(F.array(group, language, F.lit("all"))).alias("cell"), *FEATURES)
    estimates = robust_estimates(levelled.join(_small(large, large), "cell"), floors, support)
    # every (language, source) takes the estimate of its smallest level that has one
    ranked = rows.select("lang", "source").distinct().select(
        "lang", "source", F.posexplode(F.array(group, language, F.lit("all"))).alias("level", "cell"))
    chosen = ranked.join(estimates, "cell").groupBy("lang", "source").agg(
        F.min_by(F.struct("centre", "whiten"), "level").alias("e")).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "e.centre", "e.whiten").checkpoint()
    judged = rows.join(_small(chosen, chosen), F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")),
                       "left").withColumn("distance", _distance(list(FEATURES)))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return judged.select("doc_id", *STATISTICS, "base_failed", "distance", kept.alias("kept"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for the ``documents`` table."""
    return judge(read_table(spark, data_dir, "documents"))
