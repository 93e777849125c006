"""Binary sinks: trajectory files with only some of their atoms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdspark.functions.stores import write_stored
from mdspark.operators import select
from mdspark.operators.trajectory import join_sized
from mdspark.session import stored
from mdspark.sources import netcdf

WRITTEN = "file_id long, topology_file_id long, file_name string, n_frames int, n_atoms int, body binary"


def kept_atoms(atoms: DataFrame) -> DataFrame:
    """The atoms that are not water, numbered anew from 1 in their old order.

    ``atoms`` are topology atoms with ``topology_file_id``.  The number of an
    atom in its topology stays as ``old_atom_id``.
    """
    order = Window.partitionBy("topology_file_id").orderBy("atom_id")
    return atoms.filter(~select.water_predicate()).withColumn("old_atom_id", F.col("atom_id")).withColumn(
        "atom_id", F.row_number().over(order)
    ).select("topology_file_id", "atom_id", "old_atom_id", "atom_name", "res_name", "res_id", "mol_id", "mass")


def _select_atoms(time_byte_order: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                file_id, topology, name, body, n_atoms, spans = (
                    batch.column(c)[row].as_py() for c in ("file_id", "topology_file_id", "file_name", "body", "file_atoms", "spans"))
                try:
                    xyz, time = netcdf.stored_coordinates(body or b"", time_byte_order)
                except (netcdf.FormatError, ValueError):
                    continue
                if xyz.shape[1] != n_atoms or not len(xyz):
                    continue
                kept = np.concatenate([np.arange(s["first"] - 1, s["last"]) for s in sorted(spans, key=lambda s: s["first"])])
                dry = netcdf.write_trajectory(xyz[:, kept], time, version=2 if xyz[:, kept].nbytes >= 1 << 31 else body[3])
                yield pa.record_batch({
                    "file_id": pa.array([file_id], pa.int64()), "topology_file_id": pa.array([topology], pa.int64()), "file_name": [name],
                    "n_frames": pa.array([len(xyz)], pa.int32()), "n_atoms": pa.array([len(kept)], pa.int32()), "body": pa.array([dry], pa.binary())})

    return run


def dry_files(files: DataFrame, kept: DataFrame, counts: DataFrame, time_byte_order: str = "little") -> DataFrame:
    """``files`` encoded anew with only the ``kept`` atoms, one row per file name.

    ``counts`` gives ``(topology_file_id, file_atoms)``.  Cut-off files and
    those that do not fit their topology give no row, nor do files of water
    alone; of copies the smallest ``file_id`` counts.  Each body is read,
    stripped and encoded in one task; only the atoms' spans go to it.
    """
    place = F.col("old_atom_id") - F.col("atom_id")
    spans = kept.groupBy("topology_file_id", place.alias("place")).agg(F.min("old_atom_id").alias("first"), F.max("old_atom_id").alias("last"))
    spans = spans.groupBy("topology_file_id").agg(F.collect_list(F.struct("first", "last")).alias("spans")).join(counts, "topology_file_id")
    named = join_sized(files.select("file_id", "topology_file_id", "file_name", "body"), spans, "topology_file_id", F.size("spans"))
    written = stored(named.mapInArrow(_select_atoms(time_byte_order), WRITTEN), "dry-files")
    one = written.groupBy("topology_file_id", "file_name").agg(F.min("file_id").alias("file_id")).select("file_id")
    return join_sized(written, one, "file_id", F.lit(1)).drop("file_id")


def write_bodies(files: DataFrame, out_dir: str) -> DataFrame:
    """Write each ``body`` to its own file below ``out_dir``; returns where.

    The path is the topology's id and the file's name, so files of equal base
    name stay apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                topology, name, body = (batch.column(c)[row].as_py() for c in ("topology_file_id", "file_name", "body"))
                path = f"{out_dir.rstrip('/')}/{topology}/{name.rpartition(':')[2].lstrip('/')}"
                write_stored(path, body)
                yield pa.record_batch({"topology_file_id": pa.array([topology], pa.int64()), "file_name": [name], "path": [path]})

    written = files.select("topology_file_id", "file_name", "body").mapInArrow(run, "topology_file_id long, file_name string, path string")
    return stored(written, "written-files")
