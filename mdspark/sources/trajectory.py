"""Binary trajectory files to coordinate rows, decoded on executors.

The landing table holds one row per uploaded file copy,
``(file_id, topology_file_id, file_name, modified_at, body)``.  Decoding is
the one place where Python runs on the data: ``mapInArrow`` hands each task
an Arrow batch of files, the NetCDF decoder turns every readable file into
NumPy arrays, and Arrow batches of ``(file_id, frame, atom_id, x, y, z,
time_ps)`` come back, a bounded number of rows per batch.  Everything around
it (file naming, frame numbering, validation, joins) is Spark SQL.

Frame numbers come from the file name: ``<run>_md.<first frame - 1>.nc``
starts at frame ``<first frame - 1> + 1``, and record ``k`` of the file is
frame ``first + k``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mdspark.operators.trajectory import join_dimension
from mdspark.sources import netcdf

ROWS_PER_BATCH = 1 << 20
NO_NUMBER = "file name carries no frame number"

COORD_SCHEMA = "file_id long, frame int, atom_id int, x double, y double, z double, time_ps double"
SUMMARY_SCHEMA = "file_id long, n_frames int, n_atoms int, complete boolean, has_coordinates boolean"


def base_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def run_name(path: Column) -> Column:
    """The base name before its last ``_md.``."""
    return F.regexp_extract(base_name(path), r"^(.*)_md\.", 1)


def first_frame(path: Column) -> Column:
    """The number after the last ``.`` of the base name without ``.nc``, plus 1.

    A range of a large file, ``name.nc#n``, starts n frames later.
    """
    stem = F.regexp_replace(base_name(path), r"\.nc(#\d+)?$", "")
    number = F.substring_index(stem, ".", -1)
    skipped = F.coalesce(F.regexp_extract(path, r"\.nc#(\d+)$", 1).try_cast("int"), F.lit(0))
    return F.when(number.rlike(r"^\d+$"), number.cast("int") + 1 + skipped)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("file_id").to_pylist()
        bodies = batch.column("body")
        n_frames, n_atoms, complete, placed = [], [], [], []
        for i in range(len(ids)):
            body = bodies[i].as_py()
            f, a, c = netcdf.file_summary(body) if body is not None else (None, None, False)
            n_frames.append(f)
            n_atoms.append(a)
            complete.append(c)
            placed.append(body is not None and netcdf.has_coordinates(body))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(n_frames, pa.int32()), pa.array(n_atoms, pa.int32()),
             pa.array(complete, pa.bool_()), pa.array(placed, pa.bool_())],
            names=["file_id", "n_frames", "n_atoms", "complete", "has_coordinates"],
        )


def _decode(batches: Iterator[pa.RecordBatch], time_byte_order: str = "little") -> Iterator[pa.RecordBatch]:
    """Coordinate rows of every readable file; its further columns go to each of its rows.

    A column ``file_atoms`` among them is filled with the file's atom count.
    """
    for batch in batches:
        carried = [c for c in batch.schema.names if c not in ("file_id", "first_frame", "body")]
        names = ["file_id", "frame", "atom_id", "x", "y", "z", "time_ps", *carried]
        ids = batch.column("file_id").to_pylist()
        firsts = batch.column("first_frame").to_pylist()
        bodies = batch.column("body")
        for i in range(len(ids)):
            body = bodies[i].as_py()
            if body is None or firsts[i] is None:
                continue
            try:
                coords, time = netcdf.decode_coordinates(body, time_byte_order)
            except (netcdf.FormatError, ValueError):
                continue
            n_frames, n_atoms = coords.shape[0], coords.shape[1]
            if n_frames == 0 or n_atoms == 0:
                continue
            step = max(1, ROWS_PER_BATCH // n_atoms)
            for k0 in range(0, n_frames, step):
                block = coords[k0:k0 + step]
                nf = block.shape[0]
                frame = np.repeat(np.arange(k0, k0 + nf, dtype=np.int32) + np.int32(firsts[i]), n_atoms)
                atom = np.tile(np.arange(1, n_atoms + 1, dtype=np.int32), nf)
                flat = block.reshape(nf * n_atoms, 3)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(nf * n_atoms, ids[i], dtype=np.int64)),
                        pa.array(frame),
                        pa.array(atom),
                        pa.array(flat[:, 0]),
                        pa.array(flat[:, 1]),
                        pa.array(flat[:, 2]),
                        pa.array(np.repeat(time[k0:k0 + nf], n_atoms)),
                        *[
                            pa.repeat(pa.scalar(n_atoms, pa.int32()) if c == "file_atoms" else batch.column(c)[i], nf * n_atoms)
                            for c in carried
                        ],
                    ],
                    names=names,
                )


def trajectory_file_frames(files: DataFrame) -> DataFrame:
    """One row per file copy: run name, first frame, header counts, completeness."""
    summary = files.select("file_id", "body").mapInArrow(_summaries, SUMMARY_SCHEMA)
    meta = files.select(
        "file_id",
        "topology_file_id",
        run_name(F.col("file_name")).alias("run_name"),
        first_frame(F.col("file_name")).alias("first_frame"),
    )
    return meta.join(summary, "file_id").select(
        "file_id", "topology_file_id", "run_name", "first_frame", "n_frames", "n_atoms", "complete"
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Quarantine list: ``(file_id, file_name, reason)`` of files that cannot be decoded."""
    summary = files.select("file_id", "body").mapInArrow(_summaries, SUMMARY_SCHEMA)
    reason = (
        F.when(F.col("n_frames").isNull(), F.lit("header does not parse"))
        .when(~F.col("complete"), F.lit("cut off before its last record"))
        .when(~F.col("has_coordinates"), F.lit("holds no coordinates"))
        .when(first_frame(F.col("file_name")).isNull(), F.lit(NO_NUMBER))
    )
    return files.select("file_id", "file_name").join(summary, "file_id").select("file_id", "file_name", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def ingest_trajectory_files(files: DataFrame, time_byte_order: str = "little") -> DataFrame:
    """Every readable file as one row per (frame, atom); copies keep their file_id.

    Unreadable files (header fails, cut off) give no rows; see
    ``unreadable_files`` for the quarantine list.  ``time_byte_order`` says how
    the files store their times, ``little`` or ``big``.
    """
    src = files.select("file_id", first_frame(F.col("file_name")).alias("first_frame"), "body")
    return src.mapInArrow(lambda batches: _decode(batches, time_byte_order), COORD_SCHEMA)


def run_coordinates(files: DataFrame) -> DataFrame:
    """Coordinate rows with the topology, run name and atom count of their file.

    Each body is read once and stays in the task that reads it.
    """
    src = files.select(
        "file_id", first_frame(F.col("file_name")).alias("first_frame"), "body",
        "topology_file_id", run_name(F.col("file_name")).alias("run_name"), F.lit(0).alias("file_atoms"),
    )
    schema = f"{COORD_SCHEMA}, topology_file_id long, run_name string, file_atoms int"
    return src.mapInArrow(_decode, schema)


def check_atom_counts(frames: DataFrame, topology: DataFrame) -> DataFrame:
    """Files whose atom dimension differs from their topology's atom count.

    ``frames`` is ``trajectory_file_frames``; ``topology`` is per valid file,
    ``(file_id, n_atoms)``.  Files without a parsed header or a valid
    topology give no row.
    """
    topo = topology.select(F.col("file_id").alias("topology_file_id"), F.col("n_atoms").alias("topology_atoms"))
    return (
        frames.filter(F.col("n_atoms").isNotNull())
        .join(topo, "topology_file_id")
        .filter(F.col("n_atoms") != F.col("topology_atoms"))
        .select("file_id", "topology_file_id", F.col("n_atoms").alias("file_atoms"), F.col("topology_atoms").cast("int"))
    )


class AtomCountMismatch(ValueError):
    """Raised by a strict load when a file's atom count differs from its topology."""


def assert_atom_counts(mismatches: DataFrame) -> None:
    """Strict mode: fail the load when any file mismatches its topology."""
    total = mismatches.count()
    if total:
        ids = ", ".join(str(r["file_id"]) for r in mismatches.orderBy("file_id").limit(20).collect())
        more = f" and {total - 20} more" if total > 20 else ""
        raise AtomCountMismatch(f"trajectory files with the wrong atom count: {ids}{more}")


def concat_trajectories(files: DataFrame) -> DataFrame:
    """All decoded segments with their run name, copies and frame numbers kept."""
    names = files.select("file_id", run_name(F.col("file_name")).alias("run_name"))
    rows = ingest_trajectory_files(files)
    return rows.join(names, "file_id").select("run_name", "file_id", "frame", "atom_id", "x", "y", "z")


FRAMES_IF_UNKNOWN = 10


def natural_order(path: Column) -> Column:
    """A sort key that compares groups of digits as whole numbers.

    Each group loses its leading zeros and gains its length in front, so a
    longer number sorts after a shorter one.
    """
    def token(t: Column) -> Column:
        digits = F.regexp_replace(t, "^0+(?=[0-9])", "")
        return F.when(t.rlike("^[0-9]"), F.concat(F.lit("0"), F.lpad(F.length(digits).cast("string"), 6, "0"), digits)).otherwise(t)

    return F.transform(F.regexp_extract_all(path, F.lit("([0-9]+|[^0-9]+)"), 1), token)


def file_positions(files: DataFrame) -> DataFrame:
    """``(file_id, directory, run_name, start)``: frames before each file of its run.

    Files of one directory and run name follow each other in natural order of
    their names; of copies under one name the smallest readable id counts.  A
    file that can't be read keeps the place its header announces, or that of
    ten frames, the usual file length.  One row per file: no bodies are sorted.
    """
    summary = files.select("file_id", "body").mapInArrow(_summaries, SUMMARY_SCHEMA)
    path = F.col("file_name")
    named = files.select("file_id", "file_name").join(summary, "file_id").withColumn("readable", F.coalesce("complete", F.lit(False)))
    one = named.groupBy("file_name").agg(
        F.min_by(F.struct("file_id", "n_frames"), F.struct(~F.col("readable"), F.col("file_id"))).alias("f")
    )
    one = one.select(
        "f.file_id", "file_name",
        F.coalesce("f.n_frames", F.lit(FRAMES_IF_UNKNOWN)).cast("long").alias("length"),
        F.regexp_extract(path, "^(.*)/", 1).alias("directory"), run_name(path).alias("run_name"),
    )
    order = Window.partitionBy("directory", "run_name").orderBy(natural_order(path), path)
    return one.select("file_id", "directory", "run_name", (F.sum("length").over(order) - F.col("length")).alias("start"))


def stitch_trajectory(files: DataFrame, positions: DataFrame) -> DataFrame:
    """Every run's files as one trajectory, frames numbered from 1 by position.

    ``positions`` is ``file_positions``.  Only coordinate rows meet it, so
    bodies stay in the tasks that read them.
    """
    src = files.select("file_id", F.lit(1).alias("first_frame"), "body")
    return join_dimension(src.mapInArrow(_decode, COORD_SCHEMA), positions, "file_id").select(
        "directory", "run_name", (F.col("frame") + F.col("start")).cast("int").alias("frame"),
        "atom_id", "file_id", "x", "y", "z",
    )
