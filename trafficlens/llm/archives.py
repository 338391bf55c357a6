"""Web archives: legacy ARC files turned into WARC files, and both read record by record.

Archives are folders of gzip files. Spark reads and writes them as text whose line end is the empty line
that stands between headers and payloads, so they may lie in any store and no task holds a whole file.
Where a record ends follows from its declared length alone.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n\r\n"
#: Fields of a record's header line after its url, by the version that an ARC file declares.
ARC_FIELDS = {
    b"1": ("ip", "date", "mime", "length"),
    b"2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of payload that go to Spark in one batch; a larger payload goes alone.
BATCH_BYTES = 1 << 23


class Record(NamedTuple):
    """A record of an archive. `http` is the head of an HTTP response, with the empty line that ends it."""

    record_id: str | None
    record_type: str | None
    url: str | None
    ip: str | None
    date: str | None
    mime: str | None
    refers_to: str | None
    http: bytes
    payload: bytes


SCHEMA = "record_id string, record_type string, url string, ip string, date string, mime string, refers_to string, http binary, payload_bytes long, payload_digest string, payload binary"


class _Joined(io.RawIOBase):
    """The bytes of a file from the pieces between its empty lines."""

    def __init__(self, pieces: Iterator[bytes]) -> None:
        self.pieces, self.rest = pieces, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if not self.rest:
            piece = next(self.pieces, None)
            self.rest = memoryview(b"" if piece is None else piece + BREAK.encode())
        n = min(len(buffer), len(self.rest))
        buffer[:n] = self.rest[:n]
        self.rest = self.rest[n:]
        return n


def _text(value: bytes) -> str:
    return value.decode("utf-8", "replace")


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    end = block.find(BREAK.encode()) + len(BREAK) if block.startswith(b"HTTP/") else 0
    return (block[:end], block[end:]) if end >= len(BREAK) else (b"", block)


def arc_records(file: io.BufferedReader, name: str) -> Iterator[Record]:
    """The records of an ARC file, as WARC would name them.

    The first record declares the version, and with it the fields of all header lines. Lines that are no
    header lines, as after a damaged record, are skipped; a record that the file's end cuts short keeps
    what there is. Ids follow from the file's name and the record's place, so a repeated task gives the
    same ones.
    """
    fields, place = ARC_FIELDS[b"1"], 0
    while line := file.readline():
        is_start = line.startswith(b"filedesc:")
        parts = line.rstrip(b"\r\n").rsplit(b" ", 1 if is_start else len(fields))
        if len(parts) != (2 if is_start else len(fields) + 1) or not parts[-1].isdigit():
            continue
        block = file.read(int(parts[-1]))
        if is_start:
            fields = ARC_FIELDS.get(block[:1], fields)
            found = dict(zip(("mime", "date"), (b"text/plain", next(iter(re.findall(rb" (\d{8,14}) ", line)), b""))))
        else:
            found = dict(zip(fields, parts[1:]))
        http, payload = (b"", block) if is_start else _split_http(block)
        digits = (_text(found["date"]) + "00010101000000"[len(found["date"]) :])[:14]
        place += 1
        yield Record(
            record_id=f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha1(f'{name} {place}'.encode()).digest()[:16], version=5)}>",
            record_type="warcinfo" if is_start else "response" if http else "resource",
            url=None if is_start else _text(parts[0]),
            ip=None if found.get("ip") in (None, b"-", b"0.0.0.0") else _text(found["ip"]),
            date=f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z",
            mime=_text(found["mime"]),
            refers_to=None,
            http=http,
            payload=payload,
        )


def warc_records(file: io.BufferedReader, name: str) -> Iterator[Record]:
    """The records of a WARC file; of repeated header fields the last counts."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline()).strip():
            field, _, value = line.partition(b":")
            fields[field.strip().lower()] = _text(value.strip())
        http, payload = _split_http(file.read(int(fields.get(b"content-length", 0))))
        named = (b"warc-record-id", b"warc-type", b"warc-target-uri", b"warc-ip-address", b"warc-date", b"content-type", b"warc-refers-to")
        yield Record(*map(fields.get, named), http, payload)


def _read(spark: SparkSession, path: str, parse: Callable[[io.BufferedReader, str], Iterator[Record]], with_payload: bool) -> DataFrame:
    pieces = spark.read.text(path, lineSep=BREAK).select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"))

    def batch_of(records: list[Record]) -> pa.RecordBatch:
        payloads = [r.payload for r in records]
        columns = [pa.array(c, pa.string()) for c in list(zip(*records))[:-2]]
        digests = [b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]
        columns += [pa.array([r.http for r in records], pa.binary()), pa.array(map(len, payloads), pa.int64()), pa.array(digests)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(payloads if with_payload else [None] * len(payloads), pa.binary())], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((file, at, piece) for batch in batches for file, at, piece in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "piece"))))
        for (file, at), own in groupby(rows, lambda r: r[:2]):
            if at:
                raise ValueError(f"{file} is not compressed as a whole, so Spark split it between tasks")
            held, size = [], 0
            for record in parse(io.BufferedReader(_Joined(piece for _, _, piece in own)), file.rpartition("/")[2]):
                held.append(record)
                size += len(record.payload)
                if size >= BATCH_BYTES or len(held) >= 10_000:
                    yield batch_of(held)
                    held, size = [], 0
            if held:
                yield batch_of(held)

    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pieces.mapInArrow(run, SCHEMA)


def read_arc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of a folder of ARC files: SCHEMA, with bare base32 SHA-1 digests of the payloads.

    Without `with_payload` that column is null, and the payloads stay in the tasks that read them.
    """
    return _read(spark, path, arc_records, with_payload)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The same columns for WARC files; lengths and digests are those of the payloads found there."""
    return _read(spark, path, warc_records, with_payload)


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))


def convert_arc(spark: SparkSession, source: str, target: str, prefer: Column | None = None) -> None:
    """Write the records of the ARC files in `source` as WARC files into the new folder `target`.

    Of records with equal payloads one is written whole, and the others become revisits of it: that with
    the highest `prefer` (default: the latest date), an expression over the columns of :func:`read_arc`.
    Between equals the highest id decides.
    """
    first = F.struct((F.col("date") if prefer is None else prefer).alias("rank"), "record_id", "url", "date").alias("first")
    heads = read_arc(spark, source, with_payload=False).where("record_type <> 'warcinfo'")
    repeated = heads.groupBy("payload_digest").agg(F.max(first).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    records = read_arc(spark, source).join(repeated, "payload_digest", "left")

    again = F.coalesce((F.col("record_type") != "warcinfo") & (F.col("first.record_id") != F.col("record_id")), F.lit(False))
    block = F.concat("http", F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1"),
        _field("WARC-Type", F.when(again, "revisit").otherwise(F.col("record_type"))),
        _field("WARC-Record-ID", F.col("record_id")),
        _field("WARC-Date", F.col("date")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-IP-Address", F.col("ip")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _field("WARC-Refers-To", F.when(again, F.col("first.record_id"))),
        _field("WARC-Refers-To-Target-URI", F.when(again, F.col("first.url"))),
        _field("WARC-Refers-To-Date", F.when(again, F.col("first.date"))),
        _field("WARC-Profile", F.when(again, F.lit(SAME_PAYLOAD))),
        _field("Content-Type", F.when(F.length("http") > 0, "application/http;msgtype=response").otherwise(F.col("mime"))),
        _field("Content-Length", F.length(block).cast("string")),
        F.lit(BREAK),
    )
    # a string column takes any bytes here, and the writer puts them into the file as they are
    records.select(F.concat(head.cast("binary"), block).cast("string").alias("value")).write.text(target, compression="gzip", lineSep=BREAK)


def with_originals(records: DataFrame) -> DataFrame:
    """Records of :func:`read_warc`, where revisits have the payload's length and digest from what they revisit.

    `original` is the head of that record's HTTP response, null for records that revisit none. Pass a
    stored table, as it is read twice.
    """
    originals = records.where("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("http").alias("original"), F.col("payload_bytes").alias("own_bytes"), F.col("payload_digest").alias("own_digest")
    )
    joined = records.join(originals, "refers_to", "left")
    return joined.withColumns({"payload_bytes": F.coalesce("own_bytes", "payload_bytes"), "payload_digest": F.coalesce("own_digest", "payload_digest")}).drop("own_bytes", "own_digest")
