from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode

import pytest

from trafficlens.llm.archives import arc_records, convert_arc, read_arc, read_warc, warc_records, with_originals

V1 = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain 20\n1 0 Crawl\nURL Length\n"
V2 = b"filedesc://b.arc 0.0.0.0 20010203040506 text/plain 200 - - 0 b.arc 10\n2 0 Crawl\n"


def response(payload: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + payload


def line(url: bytes, block: bytes, version: int = 1, date: bytes = b"20010203040506", ip: bytes = b"1.2.3.4") -> bytes:
    more = b" 200 abc - 77 b.arc" if version == 2 else b""
    return b"%s %s %s text/html%s %d\n%s\n" % (url, ip, date, more, len(block), block)


@pytest.fixture
def archives(tmp_path):
    """Two ARC files made up for the test, one of each version."""
    payloads = [b"", b"<p>\r\n\r\nhttp://x 1.1.1.1 20010101000000 text/html 9\n</p>\r\n\r\n", bytes(range(256)), b"\r\n\r\n" * 1000]
    (tmp_path / "arc").mkdir()
    first = V1 + b"".join(line(b"http://a/%d" % i, response(p)) for i, p in enumerate(payloads)) + line(b"dns:a", b"a. 1 IN A", ip=b"0.0.0.0")
    second = V2 + b"".join(line(b"http://b/%d with space" % i, response(p), 2, b"2002") for i, p in enumerate(payloads[1:], 1))
    # two members, as from a crawler that compresses record by record
    (tmp_path / "arc/a.arc.gz").write_bytes(gzip.compress(first[:90]) + gzip.compress(first[90:]))
    (tmp_path / "arc/b.arc.gz").write_bytes(gzip.compress(second))
    return str(tmp_path), payloads


def test_header_lines_of_both_versions():
    found = list(arc_records(io.BufferedReader(io.BytesIO(V2 + line(b"http://a b", response(b"x"), 2, b"20020101"))), "b"))
    assert [(r.record_type, r.url, r.date, r.ip, r.payload) for r in found] == [
        ("warcinfo", None, "2001-02-03T04:05:06Z", None, b"2 0 Crawl\n"),
        ("response", "http://a b", "2002-01-01T00:00:00Z", "1.2.3.4", b"x"),
    ]


def test_an_empty_url_is_no_damage():
    found = arc_records(io.BufferedReader(io.BytesIO(V1 + line(b"", response(b"x")) + line(b"http://a", response(b"y")))), "a")
    assert [(r.url, r.payload) for r in found][1:] == [("", b"x"), ("http://a", b"y")]


def test_damaged_archives():
    damaged = V1 + b"\nno header\n" + line(b"http://a", b"plain") + b"http://b 1.1.1.1 20010203040506 text/html 50\nshort"
    assert [(r.record_type, r.payload) for r in arc_records(io.BufferedReader(io.BytesIO(damaged)), "a")][1:] == [("resource", b"plain"), ("resource", b"short")]
    assert list(arc_records(io.BufferedReader(io.BytesIO(b"")), "a")) == []


def test_payloads_survive_and_copies_are_revisits(spark, archives):
    folder, payloads = archives
    convert_arc(spark, f"{folder}/arc", f"{folder}/warc")
    records = read_warc(spark, f"{folder}/warc").cache()
    rows = {r["url"]: r for r in with_originals(records).where("record_type <> 'warcinfo'").collect()}
    assert len(rows) == 8
    for i, payload in enumerate(payloads):
        for url in (f"http://a/{i}", f"http://b/{i} with space")[: 1 if i == 0 else 2]:
            row = rows[url]
            assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
            again = i > 0 and url.startswith("http://a")  # the later date stays
            assert row["record_type"] == ("revisit" if again else "response")
            assert row["payload"] == (b"" if again else payload)
            assert bytes(row["http"]) == response(b"")
    assert (rows["dns:a"]["record_type"], bytes(rows["dns:a"]["payload"]), rows["dns:a"]["ip"]) == ("resource", b"a. 1 IN A", None)
    assert {r["record_id"] for r in read_arc(spark, f"{folder}/arc").collect()} == {r["record_id"] for r in records.collect()}
    records.unpersist()


def test_written_files_follow_declared_lengths(spark, archives, tmp_path):
    folder, _ = archives
    convert_arc(spark, f"{folder}/arc", f"{folder}/warc")
    files = [gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("*.gz")]
    assert sum(len(list(warc_records(io.BufferedReader(io.BytesIO(f)), "w"))) for f in files) == 10
    assert all(f.startswith(b"WARC/1.1\r\nWARC-Type: ") and f.endswith(b"\r\n\r\n") for f in files if f)
