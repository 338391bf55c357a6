"""Bare Avro datums in message values: schema mapping, decoding, encoding.

Each message value of the access-log topic is one Avro datum written with a
fixed schema (no container header, no schema id); the same schema is the
writer and the reader schema.

Spark's own ``from_avro`` / ``to_avro`` live in the optional ``spark-avro``
module, which is not always deployed, and they fail a task on a malformed
datum.  So the codec runs as an Arrow-batched ``mapInArrow`` stage: each task decodes
its partition's values batch by batch with a small decoder built once per
task from the schema (written from the Avro 1.x binary encoding
specification).  Rows stay partitioned as they were read; nothing is
shuffled or gathered.

Type mapping (the layout ``from_avro`` gives):

=========================  ==========================================
Avro                       Spark
=========================  ==========================================
null / boolean             (union branch) / BOOLEAN
int / long                 INT / BIGINT
long timestamp-micros      TIMESTAMP
float / double             FLOAT / DOUBLE
string / enum              STRING (an enum as its symbol)
bytes / fixed              BINARY
array / map                ARRAY<...> / MAP<STRING, ...>
record                     STRUCT<...>
union of null and one T    T, nullable
other unions               STRUCT<member0, member1, ...>, one set
=========================  ==========================================

A value that is null, ends early, holds a negative length, an out-of-range
union branch or enum index, invalid UTF-8, or bytes after the datum is set
aside with a reason instead of failing the task.
"""

from __future__ import annotations

import datetime as _dt
import json
import struct as _struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.session import ship_package
from trafficlens.sources.topics import MESSAGE_KEY

REASON_NULL = "null_value"
REASON_UNDECODABLE = "undecodable"

_PRIMITIVE_SPARK = {
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "bytes": T.BinaryType(),
}


class AvroError(ValueError):
    """The bytes are not one datum of the schema."""


# ------------------------------------------------------------ schema mapping


def parse_schema(schema_json: str) -> dict:
    return json.loads(schema_json)


def _resolve(schema, named: dict):
    """Replace references to named types by their definitions."""
    if isinstance(schema, str):
        return named.get(schema, schema)
    return schema


def _register(schema, named: dict, namespace: str | None = None) -> None:
    if isinstance(schema, dict):
        kind = schema.get("type")
        if kind in ("record", "enum", "fixed"):
            ns = schema.get("namespace", namespace)
            name = schema["name"]
            named[name] = schema
            if ns and "." not in name:
                named[f"{ns}.{name}"] = schema
            if kind == "record":
                for f in schema["fields"]:
                    _register(f["type"], named, ns)
        elif kind == "array":
            _register(schema["items"], named, namespace)
        elif kind == "map":
            _register(schema["values"], named, namespace)
        elif isinstance(kind, (dict, list)):
            _register(kind, named, namespace)
    elif isinstance(schema, list):
        for branch in schema:
            _register(branch, named, namespace)


def named_types(schema) -> dict:
    named: dict = {}
    _register(schema, named)
    return named


def _is_null(schema) -> bool:
    return schema == "null" or (isinstance(schema, dict) and schema.get("type") == "null")


def spark_type(schema, named: dict | None = None) -> tuple[T.DataType, bool]:
    """(Spark type, nullable) of an Avro schema."""
    named = named if named is not None else named_types(schema)
    schema = _resolve(schema, named)
    if isinstance(schema, list):
        branches = [b for b in schema if not _is_null(b)]
        nullable = len(branches) < len(schema)
        if len(branches) == 1:
            return spark_type(branches[0], named)[0], nullable
        members = [
            T.StructField(f"member{i}", spark_type(b, named)[0], True) for i, b in enumerate(branches)
        ]
        return T.StructType(members), nullable
    if isinstance(schema, str):
        return _PRIMITIVE_SPARK[schema], False
    kind = schema["type"]
    if isinstance(kind, (dict, list)):
        return spark_type(kind, named)
    if kind == "long" and schema.get("logicalType") in ("timestamp-micros", "timestamp-millis"):
        return T.TimestampType(), False
    if kind in _PRIMITIVE_SPARK:
        return _PRIMITIVE_SPARK[kind], False
    if kind == "enum":
        return T.StringType(), False
    if kind == "fixed":
        return T.BinaryType(), False
    if kind == "array":
        return T.ArrayType(spark_type(schema["items"], named)[0], True), False
    if kind == "map":
        return T.MapType(T.StringType(), spark_type(schema["values"], named)[0], True), False
    if kind == "record":
        fields = []
        for f in schema["fields"]:
            dt, nullable = spark_type(f["type"], named)
            fields.append(T.StructField(f["name"], dt, nullable))
        return T.StructType(fields), False
    raise ValueError(f"unsupported Avro type {kind!r}")


def record_struct(schema_json: str) -> T.StructType:
    """The Spark struct of a record schema."""
    schema = parse_schema(schema_json)
    dt, _ = spark_type(schema)
    if not isinstance(dt, T.StructType):
        raise ValueError("the schema is not a record")
    return dt


def schema_columns(schema_json: str) -> list[tuple[int, str, str, bool]]:
    """(position, field, Spark type text, nullable) per top-level field."""
    schema = parse_schema(schema_json)
    named = named_types(schema)
    out = []
    for i, f in enumerate(schema["fields"]):
        dt, nullable = spark_type(f["type"], named)
        out.append((i, f["name"], dt.simpleString().upper(), nullable))
    return out


# ------------------------------------------------------------ decoding

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    n = len(buf)
    while True:
        if pos >= n:
            raise AvroError("datum ends early")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroError("varint too long")
    if acc >> 64:
        raise AvroError("varint beyond 64 bits")
    return (acc >> 1) ^ -(acc & 1), pos


def _read_int(buf: bytes, pos: int) -> tuple[int, int]:
    v, pos = _read_long(buf, pos)
    if not -(2**31) <= v < 2**31:
        raise AvroError("int out of range")
    return v, pos


def _take(buf: bytes, pos: int, size: int) -> tuple[bytes, int]:
    if size < 0:
        raise AvroError("negative length")
    end = pos + size
    if end > len(buf):
        raise AvroError("datum ends early")
    return buf[pos:end], end


def _reader(schema, named: dict):
    """A function (buf, pos) -> (value, pos) for one schema node."""
    schema = _resolve(schema, named)
    if isinstance(schema, list):
        branches = [_reader(b, named) for b in schema]
        non_null = [i for i, b in enumerate(schema) if not _is_null(b)]
        simple = len(non_null) == 1
        slot = {i: k for k, i in enumerate(non_null)}
        width = len(non_null)

        def read_union(buf, pos):
            idx, pos = _read_long(buf, pos)
            if not 0 <= idx < len(branches):
                raise AvroError("union branch out of range")
            value, pos = branches[idx](buf, pos)
            if idx not in slot or simple:
                return value, pos
            members = [None] * width
            members[slot[idx]] = value
            return tuple(members), pos

        return read_union
    if isinstance(schema, str):
        kind, logical = schema, None
    else:
        kind, logical = schema["type"], schema.get("logicalType")
        if isinstance(kind, (dict, list)):
            return _reader(kind, named)
    if kind == "null":
        return lambda buf, pos: (None, pos)
    if kind == "boolean":

        def read_bool(buf, pos):
            raw, pos = _take(buf, pos, 1)
            if raw[0] > 1:
                raise AvroError("invalid boolean")
            return raw[0] == 1, pos

        return read_bool
    if kind == "int":
        return _read_int
    if kind == "long":
        if logical == "timestamp-micros":

            return _read_long  # Arrow takes microseconds, also beyond the years that datetime knows
        if logical == "timestamp-millis":

            def read_ts_ms(buf, pos):
                v, pos = _read_long(buf, pos)
                if not -(2**63) <= 1000 * v < 2**63:
                    raise AvroError("timestamp out of range")
                return 1000 * v, pos

            return read_ts_ms
        return _read_long
    if kind == "float":

        def read_float(buf, pos):
            raw, pos = _take(buf, pos, 4)
            return _struct.unpack("<f", raw)[0], pos

        return read_float
    if kind == "double":

        def read_double(buf, pos):
            raw, pos = _take(buf, pos, 8)
            return _struct.unpack("<d", raw)[0], pos

        return read_double
    if kind == "bytes":

        def read_bytes(buf, pos):
            size, pos = _read_long(buf, pos)
            return _take(buf, pos, size)

        return read_bytes
    if kind == "string":

        def read_string(buf, pos):
            size, pos = _read_long(buf, pos)
            raw, pos = _take(buf, pos, size)
            try:
                return raw.decode("utf-8"), pos
            except UnicodeDecodeError as exc:
                raise AvroError("invalid UTF-8") from exc

        return read_string
    if kind == "enum":
        symbols = schema["symbols"]

        def read_enum(buf, pos):
            idx, pos = _read_int(buf, pos)
            if not 0 <= idx < len(symbols):
                raise AvroError("enum index out of range")
            return symbols[idx], pos

        return read_enum
    if kind == "fixed":
        size = int(schema["size"])
        return lambda buf, pos: _take(buf, pos, size)
    if kind in ("array", "map"):
        item = _reader(schema["items"] if kind == "array" else schema["values"], named)
        is_map = kind == "map"
        read_key = _reader("string", named)

        def read_blocks(buf, pos):
            out = []
            while True:
                count, pos = _read_long(buf, pos)
                if count == 0:
                    break
                if count < 0:
                    count = -count
                    _, pos = _read_long(buf, pos)  # block size in bytes
                for _ in range(count):
                    if is_map:
                        k, pos = read_key(buf, pos)
                        v, pos = item(buf, pos)
                        out.append((k, v))
                    else:
                        v, pos = item(buf, pos)
                        out.append(v)
            if is_map:
                # A repeated key keeps its last value, as a dict would.
                return list(dict(out).items()), pos
            return out, pos

        return read_blocks
    if kind == "record":
        fields = [(f["name"], _reader(f["type"], named)) for f in schema["fields"]]

        def read_record(buf, pos):
            out = {}
            for name, read in fields:
                out[name], pos = read(buf, pos)
            return out, pos

        return read_record
    raise ValueError(f"unsupported Avro type {kind!r}")


def datum_reader(schema_json: str):
    """A function bytes -> record dict that raises :class:`AvroError` unless
    the bytes are exactly one datum."""
    schema = parse_schema(schema_json)
    read = _reader(schema, named_types(schema))

    def decode(buf: bytes) -> dict:
        value, pos = read(buf, 0)
        if pos != len(buf):
            raise AvroError("bytes after the datum")
        return value

    return decode


# ------------------------------------------------------------ encoding


def _write_long(v: int, out: bytearray) -> None:
    z = (v << 1) ^ (v >> 63)
    z &= (1 << 64) - 1
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)


def _writer(schema, named: dict):
    """A function (value, out) appending the datum's bytes to ``out``."""
    schema = _resolve(schema, named)
    if isinstance(schema, list):
        writers = [_writer(b, named) for b in schema]
        non_null = [i for i, b in enumerate(schema) if not _is_null(b)]
        null_idx = next((i for i, b in enumerate(schema) if _is_null(b)), None)
        simple = len(non_null) == 1

        def write_union(value, out):
            if value is None:
                if null_idx is None:
                    raise AvroError("null for a union without null")
                _write_long(null_idx, out)
                return
            if simple:
                _write_long(non_null[0], out)
                writers[non_null[0]](value, out)
                return
            members = value.values() if isinstance(value, dict) else value
            for k, member in enumerate(members):
                if member is not None:
                    _write_long(non_null[k], out)
                    writers[non_null[k]](member, out)
                    return
            if null_idx is None:
                raise AvroError("no union member set")
            _write_long(null_idx, out)

        return write_union
    if isinstance(schema, str):
        kind, logical = schema, None
    else:
        kind, logical = schema["type"], schema.get("logicalType")
        if isinstance(kind, (dict, list)):
            return _writer(kind, named)
    if kind == "null":
        return lambda value, out: None
    if kind == "boolean":
        return lambda value, out: out.append(1 if value else 0)
    if kind in ("int", "long"):
        if logical in ("timestamp-micros", "timestamp-millis"):
            unit = 1 if logical == "timestamp-micros" else 1000

            def write_ts(value, out):
                if isinstance(value, _dt.datetime):
                    if value.tzinfo is None:
                        value = value.replace(tzinfo=_dt.timezone.utc)
                    delta = value - _EPOCH
                    value = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
                _write_long(int(value) // unit, out)

            return write_ts
        return lambda value, out: _write_long(int(value), out)
    if kind == "float":
        return lambda value, out: out.extend(_struct.pack("<f", value))
    if kind == "double":
        return lambda value, out: out.extend(_struct.pack("<d", value))
    if kind in ("bytes", "string"):
        is_text = kind == "string"

        def write_bytes(value, out):
            raw = value.encode("utf-8") if is_text else bytes(value)
            _write_long(len(raw), out)
            out.extend(raw)

        return write_bytes
    if kind == "enum":
        index = {s: i for i, s in enumerate(schema["symbols"])}
        return lambda value, out: _write_long(index[value], out)
    if kind == "fixed":
        return lambda value, out: out.extend(bytes(value))
    if kind in ("array", "map"):
        is_map = kind == "map"
        item = _writer(schema["values"] if is_map else schema["items"], named)
        write_key = _writer("string", named)

        def write_blocks(value, out):
            items = list(value.items() if isinstance(value, dict) else value or [])
            if items:
                _write_long(len(items), out)
                for it in items:
                    if is_map:
                        write_key(it[0], out)
                        item(it[1], out)
                    else:
                        item(it, out)
            _write_long(0, out)

        return write_blocks
    if kind == "record":
        fields = [(f["name"], _writer(f["type"], named)) for f in schema["fields"]]

        def write_record(value, out):
            for name, write in fields:
                write(value[name] if isinstance(value, dict) else getattr(value, name), out)

        return write_record
    raise ValueError(f"unsupported Avro type {kind!r}")


def datum_writer(schema_json: str):
    """A function record -> bytes of one bare datum."""
    schema = parse_schema(schema_json)
    write = _writer(schema, named_types(schema))

    def encode(record) -> bytes:
        out = bytearray()
        write(record, out)
        return bytes(out)

    return encode


# ------------------------------------------------------------ DataFrame stages


def _arrow_schema(struct_type: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(struct_type, timestamp_utc=True, prefers_large_types=False)


def _as_python(value, dt: T.DataType):
    """Decoded value -> what pyarrow expects for the Spark type."""
    if value is None:
        return None
    if isinstance(dt, T.StructType):
        if isinstance(value, tuple):
            return {f.name: _as_python(v, f.dataType) for f, v in zip(dt.fields, value)}
        return {f.name: _as_python(value.get(f.name), f.dataType) for f in dt.fields}
    if isinstance(dt, T.ArrayType):
        return [_as_python(v, dt.elementType) for v in value]
    if isinstance(dt, T.MapType):
        return [(k, _as_python(v, dt.valueType)) for k, v in value]
    return value


def decode_values(messages: DataFrame, schema_json: str) -> DataFrame:
    """Decode ``value`` of a message table: one row per input row.

    Output: the message key columns, ``key``, ``timestamp``, ``value``,
    ``reason`` (null when decoded) and ``record``, a struct of the schema's
    fields (null when the value was set aside).
    """
    record_type = record_struct(schema_json)
    out_type = T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("key", T.BinaryType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("value", T.BinaryType()),
            T.StructField("reason", T.StringType()),
            T.StructField("record", record_type),
        ]
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = datum_reader(schema_json)
        arrow_schema = _arrow_schema(out_type)
        for batch in batches:
            values = batch.column("value").to_pylist()
            reasons, records = [], []
            for v in values:
                if v is None:
                    reasons.append(REASON_NULL)
                    records.append(None)
                    continue
                try:
                    rec = decode(v)
                except AvroError:
                    reasons.append(REASON_UNDECODABLE)
                    records.append(None)
                    continue
                reasons.append(None)
                records.append(_as_python(rec, record_type))
            arrays = [
                batch.column("topic"),
                batch.column("partition"),
                batch.column("offset"),
                batch.column("key"),
                batch.column("timestamp").cast(arrow_schema.field("timestamp").type),
                batch.column("value"),
                pa.array(reasons, type=pa.string()),
                pa.array(records, type=arrow_schema.field("record").type),
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    ship_package(messages.sparkSession)
    cols = [*MESSAGE_KEY, "key", "timestamp", "value"]
    return messages.select(*cols).mapInArrow(decode_batches, out_type)


def decoded_records(decoded: DataFrame) -> DataFrame:
    """Accepted rows: message key columns, then each schema field in order."""
    record_type = decoded.schema["record"].dataType
    return decoded.where(F.col("reason").isNull()).select(
        *MESSAGE_KEY, *[F.col("record").getField(f.name).alias(f.name) for f in record_type.fields]
    )


def quarantined(decoded: DataFrame) -> DataFrame:
    """Set-aside rows: message key columns, the raw value and the reason."""
    return decoded.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "value", "reason")


def encode_records(records: DataFrame, schema_json: str, keep: list[str] | None = None) -> DataFrame:
    """Encode the schema's columns of each row into ``value`` (bare datum).

    ``keep`` columns pass through unchanged before ``value``.
    """
    keep = list(keep if keep is not None else MESSAGE_KEY)
    record_type = record_struct(schema_json)
    # as numbers, for Python's dates end with the year 9999
    values = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in record_type.fields]
    in_cols = [*keep, F.struct(*values).alias("record")]
    staged = records.select(*in_cols)
    out_type = T.StructType(
        [staged.schema[c] for c in keep] + [T.StructField("value", T.BinaryType())]
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = datum_writer(schema_json)
        arrow_schema = _arrow_schema(out_type)
        for batch in batches:
            recs = batch.column("record").to_pylist()
            values = [encode(r) for r in recs]
            arrays = [batch.column(c) for c in keep] + [pa.array(values, type=pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    ship_package(records.sparkSession)
    return staged.mapInArrow(encode_batches, out_type)
