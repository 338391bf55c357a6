"""Sparse index documents of decoded access-log records.

A document is a JSON object of the record's top-level fields without the
empty ones (null, "", a number equal to 0, false, [] and {}).  Values are
rendered for search: the enum as its symbol, maps as objects, timestamps as
ISO-8601 UTC instants, fixed bytes as lower-case hex and a union struct as
the value of its chosen member.  Nested values stay whole.

Each field becomes a VARIANT value so the document is one
``MAP<STRING, VARIANT>`` pruned by :func:`trafficlens.operators.alerts.prune_empty`
and written by ``to_json``; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.operators.alerts import message_doc_id, prune_empty


def iso_instant(ts: Column) -> Column:
    """A timestamp as ISO-8601 UTC text with microseconds, whatever the session's time zone."""
    micros = F.unix_micros(ts)
    seconds = F.floor(micros / F.lit(1_000_000).cast("decimal(7)")).cast("long")
    clock = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.concat(F.replace(clock.cast("string"), F.lit(" "), F.lit("T")), F.lit("."), F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"), F.lit("Z"))


def _variant(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.TimestampType):
        return iso_instant(c).cast("variant")
    if isinstance(dt, T.BinaryType):
        return F.lower(F.hex(c)).cast("variant")
    if isinstance(dt, T.StructType) and all(f.name.startswith("member") for f in dt.fields):
        return F.coalesce(*[_variant(c.getField(f.name), f.dataType) for f in dt.fields])
    if isinstance(dt, (T.StructType, T.MapType, T.ArrayType)):
        return F.to_variant_object(c)
    return c.cast("variant")


def document_map(df: DataFrame, fields: list[str]) -> Column:
    """``MAP<STRING, VARIANT>`` of the given top-level columns."""
    pairs = []
    for name in fields:
        pairs += [F.lit(name), _variant(F.col(name), df.schema[name].dataType)]
    return F.create_map(*pairs)


def index_documents(records: DataFrame, index: str, fields: list[str]) -> DataFrame:
    """``index, doc_id, doc`` rows; doc_id is topic-partition-offset."""
    doc = F.to_json(prune_empty(document_map(records, fields)))
    return records.select(
        F.lit(index).alias("index"), message_doc_id().alias("doc_id"), doc.alias("doc")
    )
