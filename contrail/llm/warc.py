"""WARC archives without repeated payloads.

Record headers are compared by payload digest; the first record of a payload
stays a response and the others become revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import numbered_copy, sized
from contrail.session import scratch_path
from contrail.sources.tables import read_table

# Shorter payloads are always stored whole.
LEAST_BYTES = 100
# Records in one archive file.
FILE_RECORDS = 2000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id bigint, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint"


def resolve_revisits(records: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``records`` (row_id, page_id, url, payload) with payload_bytes, payload_digest, record_type, original and refers_to.

    Of records with equal payloads of at least ``least_bytes`` bytes the one
    with the smallest page_id is the response, of equal ids one of them;
    ``original`` and ``refers_to`` name its row_id and page_id in the others.
    Records without a page_id come last. Only headers are shuffled, as long as
    few records repeat others. A null payload counts as empty.
    """
    payload = F.coalesce("payload", F.lit(""))
    headed = records.withColumn("payload_bytes", F.octet_length(payload).cast("bigint")).withColumn(
        "payload_digest", F.sha2(payload, 256))
    headers = headed.where(F.col("payload_bytes") >= least_bytes).select("row_id", "page_id", "payload_digest", "payload_bytes")
    least = F.min(F.struct(F.col("page_id").isNull().alias("nameless"), "page_id", "row_id"))
    originals = headers.groupBy("payload_digest").agg(
        least.alias("first"), F.max("payload_bytes").alias("payload_bytes"), F.count("*").alias("n")).where("n > 1")
    # The length is a second key so that the join deals both sides anew and Spark can split a payload with many records.
    repeats = headers.select("row_id", "payload_digest", "payload_bytes").join(originals, ["payload_digest", "payload_bytes"]).where(
        F.col("row_id") != F.col("first.row_id")).select(
        "row_id", F.col("first.row_id").alias("original"), F.col("first.page_id").alias("refers_to"))
    kind = F.when(F.col("original").isNull(), "response").otherwise("revisit")
    return headed.join(sized(repeats), "row_id", "left").withColumn("record_type", kind)


def _name(page_id: str, row_id: str) -> Column:
    """A record's own name: the page_id, empty if null, and the row."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(":"), F.col(row_id), F.lit(">"))


def _record() -> Column:
    """The text of one record: fresh headers and an HTTP message, whose body only a response has."""
    line = "\r\n"
    body = F.when(F.col("record_type") == "response", F.coalesce("payload", F.lit(""))).otherwise("")
    message = F.concat(F.lit(f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}Content-Length: "),
                       F.col("payload_bytes"), F.lit(line * 2), body)
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), "record_type"),
             F.concat(F.lit("WARC-Record-ID: "), _name("page_id", "row_id")),
             F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
             F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
             F.concat(F.lit("WARC-Payload-Digest: sha256:"), "payload_digest"),
             F.when(F.col("record_type") == "revisit", F.concat(F.lit("WARC-Refers-To: "), _name("refers_to", "original"))),
             F.when(F.col("record_type") == "revisit", F.lit(f"WARC-Profile: {_PROFILE}")),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), F.octet_length(message))]
    return F.concat(F.concat_ws(line, *lines), F.lit(line * 2), message, F.lit(line * 2))


def gzip_member(record: bytes) -> bytes:
    """A record as a gzip member of its own, without its last byte, which is zero.

    A member ends with its length in four bytes, the highest last. A record of
    16 MB or more, where that is not zero, is followed by an empty member.
    """
    member = gzip.compress(record, 3, mtime=0)
    return (member if not member[-1] else member + gzip.compress(b"", mtime=0))[:-1]


def write_archives(records: DataFrame, path: str) -> None:
    """Write resolved records as WARC files in the new folder ``path``, one gzip member per record.

    Spark's text writer stores the bytes as they are and ends each record with the zero that ``gzip_member`` leaves to it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"member": pa.array([gzip_member(r.as_py()) for r in batch.column("record")], pa.binary())})

    members = records.select(_record().cast("binary").alias("record")).mapInArrow(run, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _head(block: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a block by lower-case name, and what follows them."""
    head, _, rest = block.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}, rest


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(record headers, HTTP headers, payload) of each record of a WARC file, gzipped or not."""
    if content.startswith(b"\x1f\x8b"):
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at) + 4
        headers, _ = _head(content[at:end])
        size = int(headers["content-length"])
        yield headers, *_head(content[end:end + size])
        at = end + size + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record_type, refers_to, payload_digest, payload_bytes) of the records in a folder.

    A response whose payload does not have the length and digest that its headers state raises an error.
    """
    def page(name: str | None) -> int | None:
        text = (name or "").removeprefix("<urn:page:").partition(":")[0]
        return int(text) if text else None

    def row(headers: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
        digest, size = headers["warc-payload-digest"].removeprefix("sha256:"), int(http["content-length"])
        if headers["warc-type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
            raise ValueError(f"damaged record {headers['warc-record-id']}")
        return page(headers["warc-record-id"]), headers["warc-type"], page(headers.get("warc-refers-to")), digest, size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        for batch in batches:
            for content in batch.column("content"):
                rows = [row(*x) for x in parse_archive(content.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, _RECORD)


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as deduplicated archives and return their records, read back.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.
    Every row gives a record, also where ids repeat or are missing.
    """
    path = scratch_path(pages.sparkSession, "warc")
    copy = numbered_copy(pages.select("page_id", "url", F.col("html").alias("payload")), "pages")
    write_archives(resolve_revisits(copy.select("row_id", "document.*")), path)
    return read_archives(pages.sparkSession, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``pages`` table through deduplicated archives and back."""
    return archived(read_table(spark, data_dir, "pages"))
