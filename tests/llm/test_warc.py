"""Archives written and read back, against plain grouping by payload."""

from __future__ import annotations

import gzip
import hashlib
import zlib

from contrail.llm import warc


def test_round_trip(spark):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20
    html = [long, "short", None, long, "short", "", long + "x", long, long + "x", "\r\n\r\n" * 40]
    rows = [(50 - i, f"http://a.test/{i}\r\nX: y", h) for i, h in enumerate(html)]
    got = warc.archived(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    want = []
    for page, _, text in rows:
        payload = (text or "").encode()
        first = min(p for p, _, t in rows if (t or "").encode() == payload)
        kind = "response" if len(payload) < 100 or first == page else "revisit"
        want.append((page, len(payload), hashlib.sha256(payload).hexdigest(), kind, first if kind == "revisit" else None))
    assert sorted(map(tuple, got)) == sorted(want)


def test_odd_tables(spark):
    kinds = "page_id bigint, url string, html string, record_type string"
    assert warc.archived(spark.createDataFrame([], kinds)).count() == 0
    page = "y" * 200
    rows = [(1, None, page, "z"), (1, None, page, "z"), (None, "u", page, "z"), (2, "u", page, "z"), (1, "u", "other" * 50, "z")]
    got = sorted([(r.page_id, r.record_type, r.refers_to) for r in warc.archived(spark.createDataFrame(rows, kinds)).collect()], key=str)
    assert got == sorted([(1, "response", None)] * 2 + [(1, "revisit", 1), (2, "revisit", 1), (None, "revisit", 1)], key=str)
    nameless = spark.createDataFrame([(None, "u", page, "z")] * 3, kinds)
    assert sorted(r.record_type for r in warc.archived(nameless).collect()) == ["response", "revisit", "revisit"]


def test_one_gzip_member_per_record_and_http_messages(spark, scratch):
    rows = [(i, i, f"http://a.test/{i}", "<p>é\n</p>" * (20 + i // 2)) for i in range(9)]
    pages = spark.createDataFrame(rows, "row_id bigint, page_id bigint, url string, payload string")
    warc.write_archives(warc.resolve_revisits(pages), f"{scratch}/warc")
    members = []
    for file in spark.read.format("binaryFile").load(f"{scratch}/warc").collect():
        rest = bytes(file.content)
        while rest:
            inflate = zlib.decompressobj(wbits=31)
            members.append(inflate.decompress(rest))
            assert inflate.eof
            rest = inflate.unused_data
    assert len(members) == len(rows)
    for member in members:
        (headers, http, payload), = warc.parse_archive(member)
        assert headers["content-type"] == "application/http; msgtype=response" and member.endswith(b"\r\n\r\n")
        whole = next(h.encode() for *_, h in rows if hashlib.sha256(h.encode()).hexdigest() in headers["warc-payload-digest"])
        assert payload == (whole if headers["warc-type"] == "response" else b"") and int(http["content-length"]) == len(whole)


def test_long_records_end_as_members_do():
    record = bytes(17 << 20)
    assert gzip.decompress(warc.gzip_member(record) + b"\0") == record
