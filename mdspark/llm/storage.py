"""Intermediate tables written once to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mdspark.session import fresh_dir

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and return the written table.

    The plan behind ``df`` runs exactly once, later readers pay only for the
    columns they use, and a lost executor costs no recomputation. While it
    runs, Python workers get whole texts in small batches.
    """
    path = fresh_dir(df.sparkSession, f"corpus-{name}")
    conf = df.sparkSession.conf
    before = conf.get(_BATCH_ROWS)
    conf.set(_BATCH_ROWS, "1000")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_BATCH_ROWS, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
