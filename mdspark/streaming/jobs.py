"""Streaming versions of ingestion and monitoring jobs.

Coordinates of running simulations arrive as files of ``coords`` rows, late
and repeated.  Every job here reads its input with ``readStream``, keeps
exactly-once results in a change-log table (``store``) under an output
folder with its own checkpoint, and runs until the available input is
processed (``trigger(availableNow=True)``); started again with the same
folder it resumes where it stopped.  The function returns the current view
of the result table.

Late data is never dropped, so there is no watermark, and no operator keeps
state that would grow with every atom delivered.  Each batch
(``foreachBatch``) stores what it brings, by blocks of frames, and reads back
only the frames it touches.

* Tables whose values combine (merged coordinates, averages) store one partial
  result per batch; the view combines them.
* Per-frame results (quality, RMSD, hydrogen bonds) are computed again for the
  frames a batch touches, and for a whole run when its reference frame changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdspark.operators import hbonds, quality, rmsd, select
from mdspark.operators import trajectory as T
from mdspark.plans.tables import Tables, table
from mdspark.session import fresh_dir
from mdspark.sources import trajectory as traj
from mdspark.streaming import store

KEY = T.KEY


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``data_dir`` as they appear.

    A table stored as a folder of Parquet files is streamed directly; a
    single-file table is picked out of its folder with a glob filter.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _dirs(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return (out_dir or fresh_dir(spark, name)).rstrip("/")


# Partial results per batch -----------------------------------------------------


MERGED = ("run_id bigint, frame int, atom_id int, x double, y double, z double, "
          "first_ingested_at timestamp, n_deliveries bigint")


def merged_trajectory(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per (run, frame, atom) over all stored batches."""
    return store.read_changes(spark, table_path, MERGED).groupBy(*KEY).agg(
        *[F.max(a).alias(a) for a in T.XYZ],
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.sum("n_deliveries").cast("int").alias("n_deliveries"),
    )


def ingest_coords_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving coordinates into a trajectory table keyed by (run, frame, atom).

    Each batch stores one row per key it brings: the position, the earliest
    arrival and the number of deliveries.  Repeated deliveries carry equal
    coordinates, so the rows of a key combine in any order.
    """
    base = _dirs(spark, "ingest_coords_stream", out_dir)

    def process(batch: DataFrame, bid: int) -> None:
        merged = batch.groupBy(*KEY).agg(
            *[F.max(a).alias(a) for a in T.XYZ],
            F.min("ingested_at").alias("first_ingested_at"),
            F.count(F.lit(1)).alias("n_deliveries"),
        )
        store.append_batch(merged, f"{base}/table", bid)

    store.run_to_end(table_stream(spark, data_dir, "coords", max_files_per_trigger), process, f"{base}/checkpoint")
    return merged_trajectory(spark, f"{base}/table")


def stream_average_structure(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-atom mean over distinct frames, kept current as frames arrive.

    A batch counts only atoms that no earlier batch brought for the frame, so
    a re-delivered frame never counts twice, and stores their sums.
    """
    base = _dirs(spark, "stream_average_structure", out_dir)
    rows_path, sums_path = f"{base}/rows", f"{base}/sums"

    def process(batch: DataFrame, bid: int) -> None:
        rows = batch.select(*KEY, *T.XYZ).dropDuplicates(KEY)
        keys = rows.select(*KEY)
        seen = store.read_frames(spark, rows_path, keys, keys.schema, before=bid)
        new = rows.join(seen, KEY, "left_anti").persist()
        try:
            sums = new.groupBy("run_id", "atom_id").agg(
                *[F.sum(a).alias(a) for a in T.XYZ], F.count(F.lit(1)).alias("n_frames")
            )
            store.append_batch(sums, sums_path, bid)
            store.append_frames(new.select(*KEY), rows_path, bid)
        finally:
            new.unpersist()

    store.run_to_end(table_stream(spark, data_dir, "coords", max_files_per_trigger), process, f"{base}/checkpoint")
    sums = store.read_changes(spark, sums_path, "run_id bigint, atom_id int, x double, y double, z double, n_frames bigint")
    n = F.sum("n_frames")
    return sums.groupBy("run_id", "atom_id").agg(*[(F.sum(a) / n).alias(a) for a in T.XYZ], n.cast("int").alias("n_frames"))


# Per-frame recomputation ----------------------------------------------------


def stream_frame_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-frame completeness kept current while late atoms arrive.

    Each batch counts the frames it touches again, over all their deliveries.
    The status is derived when the result is read, from the latest counts.
    """
    base = _dirs(spark, "stream_frame_quality", out_dir)
    rows_path, counts_path = f"{base}/rows", f"{base}/counts"

    def process(batch: DataFrame, bid: int) -> None:
        rows = batch.select(*KEY, *T.XYZ)
        store.append_frames(rows, rows_path, bid)
        frames = store.read_frames(spark, rows_path, rows, rows.schema)
        store.append_batch(quality.frame_counts(frames), counts_path, bid)

    store.run_to_end(table_stream(spark, data_dir, "coords", max_files_per_trigger), process, f"{base}/checkpoint")
    counts = store.read_changes(spark, counts_path, "run_id bigint, frame int, n_present int, n_nan int, n_rows bigint")
    t = Tables(spark, data_dir)
    return quality.classify(store.latest_rows(counts, ["run_id", "frame"]), quality.expected_atoms(t.runs, t.systems))


def _labelled_stream(spark: SparkSession, data_dir: str, atom_filter, max_files_per_trigger: int | None) -> DataFrame:
    """Streamed coordinates joined to the static topology, repeated deliveries included."""
    t = Tables(spark, data_dir)
    labels = T.run_systems(t.runs).join(T.topology_atoms(t.atoms).filter(atom_filter), "system_id")
    src = table_stream(spark, data_dir, "coords", max_files_per_trigger)
    return src.select(*KEY, "x", "y", "z").join(labels, ["run_id", "atom_id"])


def stream_rmsd_atoms(spark: SparkSession, data_dir: str, atom_name: str = "CA", out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Best-fit RMSD of every frame to its run's first frame, as frames stream in.

    The first frame is the smallest over the run's water-free rows, as in
    ``rmsd_atoms``.  Each batch stores its new selected rows, then
    recomputes the RMSD of the frames it touched.  When a batch brings an
    earlier frame (a new reference) or completes the reference frame, every
    frame of that run is recomputed.
    """
    base = _dirs(spark, "stream_rmsd_atoms", out_dir)
    rows_path, refs_path, out_path = f"{base}/rows", f"{base}/refs", f"{base}/rmsd"
    t = Tables(spark, data_dir)
    # The reference is the smallest frame over all water-free rows, as in the
    # table job, so the stream carries every water-free row; only the
    # selected atoms are stored.  It keeps no state: repeated deliveries are
    # collapsed when the RMSD is computed.
    water_free = T.run_systems(t.runs).join(
        T.topology_atoms(t.atoms).filter(~select.water_predicate()).select("system_id", "atom_id", "atom_name"),
        "system_id",
    ).select("run_id", "atom_id", (select.atom_name() == atom_name.strip()).alias("selected"))
    src = table_stream(spark, data_dir, "coords", max_files_per_trigger)
    stream = src.select(*KEY, "x", "y", "z").join(water_free, ["run_id", "atom_id"])

    def process(batch: DataFrame, bid: int) -> None:
        batch = batch.persist()
        try:
            chosen = batch.filter(F.col("selected")).select(*KEY, "x", "y", "z")
            store.append_frames(chosen, rows_path, bid)
            prev = store.read_changes(spark, refs_path, "run_id bigint, ref_frame int", before=bid)
            prev = store.latest_rows(prev, ["run_id"]).withColumnRenamed("ref_frame", "prev_ref")
            batch_min = batch.groupBy("run_id").agg(F.min("frame").alias("batch_min"))
            # Frames without a selected atom are reported too, with a null.
            touched = batch.select("run_id", "frame").distinct()
            refs = batch_min.join(prev, "run_id", "left").select(
                "run_id",
                F.least(F.coalesce("prev_ref", "batch_min"), F.col("batch_min")).alias("ref_frame"),
                "prev_ref",
            )
            ref_touched = touched.join(prev, "run_id").filter(F.col("frame") == F.col("prev_ref")).select("run_id")
            changed = (
                refs.filter(F.col("prev_ref").isNull() | (F.col("ref_frame") < F.col("prev_ref"))).select("run_id")
                .union(ref_touched)
                .distinct()
            )
            store.append_batch(refs.select("run_id", "ref_frame").join(changed, "run_id"), refs_path, bid)
            current = store.latest_rows(store.read_changes(spark, refs_path, "run_id bigint, ref_frame int"), ["run_id"])
            # Every stored frame has a row in the result log (each batch scores
            # the frames it touched), so a changed run's frames come from that
            # per-frame log rather than from the per-atom rows.
            known = store.read_changes(
                spark, out_path, "run_id bigint, frame int, rmsd double", before=bid
            ).select("run_id", "frame")
            targets = (
                touched.join(changed, "run_id", "left_anti")
                .union(known.union(touched).join(changed, "run_id"))
                .distinct()
            )
            ref_frames = current.join(targets.select("run_id").distinct(), "run_id").select(
                "run_id", F.col("ref_frame").alias("frame")
            )
            needed = store.read_frames(spark, rows_path, targets.union(ref_frames), chosen.schema)
            store.append_batch(rmsd.best_fit_rmsd(needed, targets, current), out_path, bid)
        finally:
            batch.unpersist()

    store.run_to_end(stream, process, f"{base}/checkpoint", "append")
    changes = store.read_changes(spark, out_path, "run_id bigint, frame int, rmsd double")
    return store.latest_rows(changes, ["run_id", "frame"])


def stream_hydrogen_bonds(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Hydrogen bonds of every frame, recomputed for the frames each batch touches.

    A truncated frame completed by late rows is recomputed when they arrive,
    and its earlier (partial) bond set is superseded.
    """
    base = _dirs(spark, "stream_hydrogen_bonds", out_dir)
    rows_path, bonds_path, marks_path = f"{base}/rows", f"{base}/bonds", f"{base}/frames"
    t = Tables(spark, data_dir)
    donors = hbonds.all_donors(t.atoms)
    topology = T.topology_atoms(t.atoms)
    pred = ~select.water_predicate() & select.polar_predicate()
    stream = _labelled_stream(spark, data_dir, pred, max_files_per_trigger).select(
        *KEY, "system_id", "atom_name", "res_name", "res_id", "x", "y", "z"
    )

    def process(batch: DataFrame, bid: int) -> None:
        batch = batch.persist()
        try:
            store.append_frames(batch, rows_path, bid)
            touched = batch.select("run_id", "frame").distinct()
            frame_rows = store.read_frames(spark, rows_path, touched, batch.schema)
            bonds = hbonds.hydrogen_bonds(frame_rows.repartition("run_id", "frame"), donors, topology)
            store.append_batch(bonds, bonds_path, bid)
            store.append_batch(touched, marks_path, bid)
        finally:
            batch.unpersist()

    store.run_to_end(stream, process, f"{base}/checkpoint", "append")
    schema = ("run_id bigint, frame int, acceptor_id int, donor_id int, h_id int, label string, "
              "distance double, angle double")
    bonds = store.read_changes(spark, bonds_path, schema)
    marks = store.read_changes(spark, marks_path, "run_id bigint, frame int")
    return store.latest_groups(bonds, marks, ["run_id", "frame"])


# Landing files ----------------------------------------------------------------


def stream_trajectory_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None, time_byte_order: str = "little") -> DataFrame:
    """Decode trajectory files as they land; append rows, quarantine the unreadable.

    Each file row is decoded in the batch that brings it; a replayed batch
    rewrites its own output folder, so no file's rows are lost or repeated.
    ``time_byte_order`` says how the files store their times, ``little`` or
    ``big``.
    """
    base = _dirs(spark, "stream_trajectory_files", out_dir)
    coords_path, bad_path = f"{base}/coords", f"{base}/quarantine"
    stream = table_stream(spark, data_dir, "trajectory_files", max_files_per_trigger)

    def process(batch: DataFrame, bid: int) -> None:
        batch = batch.persist()
        try:
            store.append_batch(traj.ingest_trajectory_files(batch, time_byte_order), coords_path, bid)
            store.append_batch(traj.unreadable_files(batch), bad_path, bid)
        finally:
            batch.unpersist()

    store.run_to_end(stream, process, f"{base}/checkpoint", "append")
    changes = store.read_changes(
        spark, coords_path, "file_id bigint, frame int, atom_id int, x double, y double, z double, time_ps double"
    )
    return changes.drop("batch_id")
