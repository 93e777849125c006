"""A change-log table for streaming results, written from ``foreachBatch``.

Each micro-batch writes its rows to a folder of its own with mode
``overwrite``: if a batch is replayed after a failure (the checkpoint only
commits after the sink returns), it rewrites the same folder with the same
rows, so a restart neither loses nor doubles anything.  Readers merge the
change log: the latest version of each key, or the latest batch that
rewrote a group.

Folders are named ``span=<level>-<first>-<last>`` for the batches they hold.
Before a batch is written, every ``MERGE`` folders of one level are copied
into one of the next, as in a log-structured merge tree.  Readers take the
largest finished folders, so a log of n batches is read from about
``MERGE * log(n)`` folders, however long the stream has run.  A folder counts
as finished when Spark has marked it so; until then its parts are read, so the
switch is atomic.  Folders whose batches a larger one holds are never read
again and may be deleted at any time no query is running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType


MERGE = 16


class Span(NamedTuple):
    """The folder of the batches ``first`` to ``last``."""

    level: int
    first: int
    last: int

    def folder(self, path: str) -> str:
        return f"{path}/span={self.level}-{self.first}-{self.last}"


def live_spans(spark: SparkSession, path: str, before: int | None = None) -> list[Span]:
    """The fewest finished folders that hold every batch once, oldest first.

    With ``before`` only older batches are covered: a batch that is replayed
    after a crash doesn't find its own earlier output.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    spans = [Span(*map(int, name[5:].split("-"))) for name in names if name.startswith("span=")]
    live: list[Span] = []
    for span in sorted(spans, key=lambda s: (s.first, -s.level)):
        if (live and span.last <= live[-1].last) or (before is not None and span.last >= before):
            continue
        if span.level and not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{span.folder(path)}/_SUCCESS")):
            continue
        live.append(span)
    return live


def _read_spans(spark: SparkSession, path: str, spans: Sequence[Span], schema: StructType) -> DataFrame:
    if not spans:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*(s.folder(path) for s in spans)).select(*schema.names)


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_id", IntegerType())])


def _write_batch(df: DataFrame, path: str, batch_id: int, write: Callable[[DataFrame, str], None]) -> None:
    """Merge older folders where enough of one level have gathered, then write the batch."""
    spark, bid = df.sparkSession, int(batch_id)
    schema = _with_batch(df.schema)
    while True:
        live = live_spans(spark, path, before=bid)
        levels = [s.level for s in live]
        full = next((level for level in sorted(set(levels)) if levels.count(level) >= MERGE), None)
        if full is None:
            break
        oldest = [s for s in live if s.level == full][:MERGE]
        write(_read_spans(spark, path, oldest, schema), Span(full + 1, oldest[0].first, oldest[-1].last).folder(path))
    write(df.withColumn("batch_id", F.lit(bid)), Span(0, bid, bid).folder(path))


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows; replaying the batch rewrites the same folder."""
    _write_batch(df, path, batch_id, lambda rows, folder: rows.write.mode("overwrite").parquet(folder))


FRAME_BLOCK = 256


def frame_block(frame: Column) -> Column:
    """The block of ``FRAME_BLOCK`` consecutive frame numbers a frame falls in."""
    return F.floor(frame / F.lit(FRAME_BLOCK)).cast("int")


def append_frames(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch of per-frame rows, one folder per frame block.

    A batch brings the frames of running simulations, so it touches few
    blocks.  Each run's block is written by one task, never all runs' frames
    of a block.  ``read_frames`` then reads back only the blocks it needs.
    """
    def write(rows: DataFrame, folder: str) -> None:
        blocked = rows.withColumn("frame_block", frame_block(F.col("frame")))
        blocked.repartition("run_id", "frame_block").write.mode("overwrite").partitionBy("frame_block").parquet(folder)

    _write_batch(df, path, batch_id, write)


def read_frames(
    spark: SparkSession, path: str, keys: DataFrame, schema: StructType, before: int | None = None
) -> DataFrame:
    """The rows stored by ``append_frames`` for the ``(run_id, frame)`` pairs of ``keys``.

    ``schema`` is that of the stored rows; stating it lets batches that
    stored no rows read as empty.

    The keys carry their frame block into the join, so Spark prunes block
    folders at run time (dynamic partition pruning) and reads only the
    blocks the keys fall in, not the whole history.  Pruning is planned
    only when the key side has a selective-looking predicate; the bound on
    the block, true for every int frame, is that predicate.  With ``before``
    only rows of older batches are read.
    """
    wanted = (
        keys.select("run_id", "frame").distinct()
        .withColumn("frame_block", frame_block(F.col("frame")))
        .filter(F.col("frame_block") > F.lit(-(2**31)))
    )
    stored = StructType([*schema.fields, StructField("frame_block", IntegerType())])
    rows = _read_spans(spark, path, live_spans(spark, path, before), stored)
    return rows.join(wanted, ["run_id", "frame", "frame_block"]).drop("frame_block")


def read_changes(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All stored rows with the ``batch_id`` that wrote them; with ``before`` only of older batches."""
    return _read_spans(spark, path, live_spans(spark, path, before), _with_batch(StructType.fromDDL(schema)))


def latest_rows(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The newest version of every key (rows carry their full current value)."""
    values = [c for c in changes.columns if c not in (*key, "batch_id")]
    newest = changes.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return newest.select(*key, *[F.col(f"v.{c}").alias(c) for c in values])


def latest_groups(rows: DataFrame, marks: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rows written by the newest batch that recomputed their group.

    ``marks`` lists ``(*group, batch_id)`` for every group a batch rewrote,
    so a group whose recomputation produced no rows is correctly empty.
    """
    newest = marks.groupBy(*group).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [*group, "batch_id"]).drop("batch_id")


def run_to_end(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Run a stream over everything available now, then stop (restartable)."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(process)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
