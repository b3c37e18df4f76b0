"""URL filter: rules by host and path, and learned path templates where no rule fits.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import read_table


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]

# A segment place under one parent is variable beyond so many distinct values.
VARIABLE_VALUES = 20
# Templates whose smoothed share of blocked labels reaches this are rejected.
REJECT_SHARE = 0.5
# Templates with fewer labelled pages are not merged: their share of blocked ones says too little about them.
MERGED_PAGES = 30
# Weight of the wider level, in pages, when a narrower level's share is smoothed.
PRIOR_PAGES = 10.0


def host_of(url: Column) -> Column:
    """The part between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct (name, verdict), or null."""
    best = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        best = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(best)
    return best


def _shape(segment: Column) -> Column:
    """``*`` for segments that vary by their look (digits, long hexadecimal), with the file ending kept."""
    plain = F.regexp_replace(segment, r"^(?:[0-9]+|[0-9a-fA-F-]{16,}|[^.]*[0-9]{3,}[^.]*)(?=\.|$)", "*")
    return F.when(segment == "", F.lit("")).otherwise(plain)


def path_templates(pages: DataFrame) -> DataFrame:
    """``pages`` (host, path) with a column ``template``.

    Paths form a tree per host. A segment becomes ``*`` if it looks like an id,
    or if more than ``VARIABLE_VALUES`` distinct values stand at its place below
    the same parents. Parents are not told apart by segments at a depth where
    the whole host has more values than that. So ``/u/ann/posts`` and
    ``/u/bob/posts`` are one place, and what is gathered per host are such
    places, whose number does not grow with its users or pages.
    """
    shapes = F.transform(F.split("path", "/"), _shape)
    # The host's length is a second key of the joins only, so that they deal both sides anew and
    # what follows them does too; Spark can then split a host with many pages.
    host, size = ["host", "host_size"], F.length("host")
    shaped = pages.withColumns({"shapes": shapes, "host_size": size})
    paths = shaped.select("host", "path").distinct().withColumn("shapes", shapes)

    def many(paths: DataFrame, place: str) -> DataFrame:
        """The places (a struct ``p`` with the segment last) at which many values stand, as a set per host."""
        key = F.col("p").dropFields("segment").alias("place")
        return paths.select("host", F.explode(F.expr(place)).alias("p")).groupBy("host", key).agg(
            F.approx_count_distinct("p.segment").alias("values")).where(F.col("values") > VARIABLE_VALUES).groupBy("host").agg(
            F.collect_set("place").alias("places"))

    depths = many(paths, "transform(shapes, (s, i) -> struct(i AS depth, s AS segment))").withColumnRenamed("places", "busy")
    parents = F.expr("transform(shapes, (s, i) -> IF(array_contains(busy, struct(i AS depth)), '*', s))")
    place = "i AS depth, array_join(slice(parents, 1, i), '/') AS parent"
    # a host without a busy depth has no variable place either
    known = paths.withColumn("host_size", size).join(depths.withColumn("host_size", size), host).withColumn("parents", parents)
    variable = depths.join(many(known, f"transform(shapes, (s, i) -> struct({place}, s AS segment))"), "host").withColumn("host_size", size)
    template = F.expr(f"""array_join(transform(shapes, (s, i) ->
        IF(array_contains(places, struct({place})), '*', s)), '/')""")
    return shaped.join(variable, host, "left").withColumn("parents", parents).withColumn(
        "template", F.when(F.col("places").isNull(), F.array_join("shapes", "/")).otherwise(template)
    ).drop("shapes", "parents", "busy", "places", "host_size")


def template_verdicts(labelled: DataFrame, reject_share: float = REJECT_SHARE, prior_pages: float = PRIOR_PAGES) -> DataFrame:
    """(host, template, share, verdict) from (host, template, blocked as 0, 1 or null), one row per template.

    Branches of one host with the same first segment and the same rounded share
    of blocked pages are merged and share their counts, if each has at least
    ``MERGED_PAGES`` labelled pages. The share of a branch is then smoothed towards that of its first segment over all hosts,
    which is smoothed towards the overall share.
    """
    counts = labelled.groupBy("host", "template").agg(
        F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")
    ).withColumn("top", F.get(F.split("template", "/"), F.lit(1)))
    alike = F.round(10 * F.col("bad") / F.col("n")).cast("string")
    merged = counts.withColumn("alike", F.when(F.col("n") >= MERGED_PAGES, alike).when(F.col("n") > 0, F.col("template")))
    branches = merged.groupBy("host", "top", "alike").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    tops = branches.groupBy("top").agg(F.sum("n").alias("top_n"), F.sum("bad").alias("top_bad"))
    overall = tops.agg((F.sum("top_bad") + 1.0).alias("all_bad"), (F.sum("top_n") + 2.0).alias("all_n"))
    top_share = (F.col("top_bad") + prior_pages * F.col("all_bad") / F.col("all_n")) / (F.col("top_n") + prior_pages)
    tops = tops.join(F.broadcast(overall)).select(F.col("top").alias("t"), top_share.alias("top_share"))
    share = (F.col("bad") + prior_pages * F.col("top_share")) / (F.col("n") + prior_pages)
    judged = branches.join(tops, F.col("top").eqNullSafe(F.col("t"))).select(
        F.col("host").alias("h"), F.col("top").alias("t"), F.col("alike").alias("a"), share.alias("share"))
    same = (F.col("host") == F.col("h")) & F.col("top").eqNullSafe(F.col("t")) & F.col("alike").eqNullSafe(F.col("a"))
    return merged.join(judged, same).select(
        "host", "template", "share", F.when(F.col("share") >= reject_share, "block").otherwise("allow").alias("verdict"))


def filter_urls(pages: DataFrame, rules: list[Rule] = RULES, labels: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, template) for every row of ``pages`` (page_id, url).

    ``rule`` is the longest fitting rule and decides; where it is null the
    page's path template does. Templates learn from ``labels`` (page_id, blocked
    as 0 or 1) or, without them, from the pages that a rule decides. A null url
    or one without ``://`` has an empty host and path.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    if labels is None:
        known = urls.withColumn("blocked", (F.col("fit.verdict") == "block").cast("int"))
    else:
        marks = labels.groupBy("page_id").agg(F.max("blocked").cast("int").alias("blocked"))
        known = urls.join(marks, "page_id", "left")
    templated = path_templates(known)
    learned = template_verdicts(templated).select("host", "template", F.col("verdict").alias("learned"))
    return templated.join(learned, ["host", "template"], "left").select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", "learned", F.lit("allow")).alias("verdict"), "template")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL verdicts for the ``pages`` table."""
    return filter_urls(read_table(spark, data_dir, "pages"))
