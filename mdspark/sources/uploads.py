"""Raw uploads read straight from storage.

A simulation leaves a topology text file and a directory of NetCDF
trajectory files.  These readers turn them into the two upload tables the
ingestion jobs work on, with the same columns as stored landing tables:

* ``topology_files``: ``file_id, file_name, uploaded_at, body`` (text), read
  with ``spark.read.text(wholetext=True)``, one row per file;
* ``trajectory_files``: ``file_id, topology_file_id, file_name,
  modified_at, body`` (binary). A file up to ``WHOLE_BYTES`` is one row, read
  with the ``binaryFile`` source. A larger one is one row per range of its
  frames, each read by seeking to it. The ``body`` of a range is a complete
  file of its frames, and ``#n`` after the file's name says that n frames come
  before it. So files may have any size, and no task holds more than a range.

Nothing is read on the driver except the file listing; bodies are loaded
by the tasks that decode them, and only when a job selects them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mdspark.functions.stores import open_stored
from mdspark.sources import netcdf

TRAJECTORY_GLOB = "*.nc"
WHOLE_BYTES = 256 << 20
RANGE_BYTES = 32 << 20
_HEADER_BYTES = 1 << 16


def _qualified_file(spark: SparkSession, path: str) -> str:
    """The fully qualified name of one file, as its file system states it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(p)
    if not status.isFile():
        raise ValueError(f"not a file: {path}")
    return status.getPath().toString()


def file_id(name: Column) -> Column:
    """A stable 64-bit id from a file's name."""
    return F.xxhash64(name)


def read_topology_files(spark: SparkSession, path: str) -> DataFrame:
    """Every topology text under ``path`` (a file, a directory or a glob)."""
    raw = spark.read.text(path, wholetext=True)
    name = F.col("_metadata.file_path")
    return raw.select(
        file_id(name).alias("file_id"),
        name.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
        F.col("value").alias("body"),
    )


def _read_head(path: str, length: int) -> tuple[bytes, netcdf.Header]:
    """All that lies before a file's first record, and the header in it."""
    with open_stored(path) as file:
        size = min(length, _HEADER_BYTES)
        while True:
            file.seek(0)
            head = file.read(size)
            try:
                header = netcdf.parse_header(head)
                start = netcdf.records_start(header)
                if start is None:
                    raise netcdf.FormatError("no record variable")
                if start <= size:
                    return head[:start], header
            except netcdf.FormatError:
                # The header may go on; but not beyond what a range may hold.
                if size >= min(length, RANGE_BYTES):
                    raise
            size = min(length, size * 4)


def _frame_ranges(range_bytes: int):
    """Ranges of frames of each large file, with the bytes that stand before its frames.

    An unreadable or cut-off file gives one range without frames.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
                try:
                    head, header = _read_head(path, length)
                    if int.from_bytes(head[4:8], "big") == netcdf.STREAMING:
                        header.numrecs = max(0, (length - len(head)) // header.recsize)
                    whole = netcdf.is_complete(header, length)
                except netcdf.FormatError:
                    head, whole = b"", False
                frames, size = (header.numrecs, header.recsize) if whole else (0, 0)
                step = max(1, range_bytes // max(size, 1))
                skipped = np.arange(0, max(frames, 1), step)
                n = len(skipped)
                yield pa.record_batch({
                    "path": [path] * n, "head": pa.array([head] * n, pa.binary()), "record_bytes": np.full(n, size),
                    "skipped": skipped, "count": np.minimum(step, frames - skipped)})

    return run


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The body of each range, one at a time: a complete file of its frames.

    Of a file that can't be used, the header alone comes back. It announces
    frames that aren't there, so the file is reported like a small one.
    """
    for batch in batches:
        for path, head, size, skipped, count in zip(*(batch.column(c).to_pylist() for c in ("path", "head", "record_bytes", "skipped", "count"))):
            body = head
            if size:
                with open_stored(path) as file:
                    file.seek(len(head) + skipped * size)
                    body = netcdf.part_of_file(head, file.read(count * size), count)
            yield pa.record_batch({"path": [path], "skipped": pa.array([skipped], pa.int64()), "content": pa.array([body], pa.binary())})


def read_trajectory_files(spark: SparkSession, path: str, glob: str = TRAJECTORY_GLOB,
                          topology_file_id: Column | None = None, whole_bytes: int = WHOLE_BYTES,
                          range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every trajectory file matching ``glob`` below ``path``, recursively.

    ``topology_file_id`` names the topology the files belong to (null when
    not given). Files of more than ``whole_bytes`` come in ranges of frames of
    about ``range_bytes``, dealt out over all tasks.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    large = raw.filter(F.col("length") > whole_bytes)
    ranges = large.select("path", "length").mapInArrow(
        _frame_ranges(range_bytes), "path string, head binary, record_bytes long, skipped long, count long"
    )
    # Ranges of one file go to different tasks; only their places are shuffled.
    parts = ranges.repartition("path", "skipped").mapInArrow(_read_ranges, "path string, skipped long, content binary")
    parts = parts.join(large.select("path", "modificationTime"), "path")
    name = F.when(F.col("skipped") > 0, F.concat("path", F.lit("#"), "skipped")).otherwise(F.col("path"))
    columns = ["path", "modificationTime", "content"]
    raw = raw.filter(F.col("length") <= whole_bytes).select(*columns).unionByName(parts.withColumn("path", name).select(*columns))
    owner = topology_file_id if topology_file_id is not None else F.lit(None)
    return raw.select(
        file_id(F.col("path")).alias("file_id"),
        owner.cast("bigint").alias("topology_file_id"),
        F.col("path").alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").alias("body"),
    )


class UploadFiles:
    """One simulation's uploads: a topology file and its trajectory directory.

    Has the ``topology_files`` and ``trajectory_files`` attributes of a
    folder of landing tables, so every job over uploads accepts it in place
    of a data folder::

        files.files_rmsd_atoms(spark, UploadFiles(spark, "sys.prmtop", "traj/"))

    Every trajectory file is attached to the topology.
    """

    def __init__(self, spark: SparkSession, topology_path: str, trajectory_path: str,
                 glob: str = TRAJECTORY_GLOB, whole_bytes: int = WHOLE_BYTES, range_bytes: int = RANGE_BYTES):
        self.spark = spark
        self.topology_path = topology_path
        self.trajectory_path = trajectory_path
        self.glob = glob
        self.whole_bytes = whole_bytes
        self.range_bytes = range_bytes
        self.topology_name = _qualified_file(spark, topology_path)

    def _topology_id(self) -> Column:
        return file_id(F.lit(self.topology_name))

    @property
    def topology_files(self) -> DataFrame:
        return read_topology_files(self.spark, self.topology_path).select(
            self._topology_id().alias("file_id"),
            F.lit(self.topology_name).alias("file_name"),
            "uploaded_at",
            "body",
        )

    @property
    def trajectory_files(self) -> DataFrame:
        return read_trajectory_files(self.spark, self.trajectory_path, self.glob, self._topology_id(), self.whole_bytes, self.range_bytes)
