"""Tables between the steps of a job, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trafficlens.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and return it as read back.

    This cuts the lineage: later steps read the files, also after executors were lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
