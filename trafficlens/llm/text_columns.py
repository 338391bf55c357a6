"""New columns computed from a text column, batch by batch in Python, beside the columns kept."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.llm.words import BATCH_BYTES, bounded

#: Takes an array of texts, possibly with nulls; returns an array for each new column.
TextFunction = Callable[[pa.Array], Sequence[pa.Array]]


def with_text_columns(table: DataFrame, keep: Sequence[str], schema: str, prepare: Callable[[], TextFunction], text: str = "text", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The columns `keep` of a table, and those of `schema` computed from its text column.

    `prepare` runs once in each task. A new column replaces a kept one of the same name. Batches are
    cut by bytes, so memory follows the longest text rather than the number of rows.
    """
    new = T.StructType.fromDDL(schema)
    rows = table.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(f"`{text}`").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            for part in bounded(batch, "text", batch_bytes):
                yield pa.RecordBatch.from_arrays([part.column("row"), *function(part.column("text"))], ["row", *new.names])

    found = rows.mapInArrow(run, T.StructType([rows.schema["row"], *new.fields]))
    return found.select(*(F.col(f"row.`{c}`") for c in keep if c not in new.names), *new.names)
