"""Jobs over the landing zone: raw topology and trajectory uploads.

``topology_files`` and ``trajectory_files`` hold the files as a simulation
engine and its setup tool hand them over.  These jobs parse and validate
them on executors, build the labelled trajectory of every run
(``load_trajectory``) and run the end-to-end analyses on it.  A run here is
identified by ``(topology_file_id, run_name)``; internally that pair travels
as one struct column ``run_id`` so the trajectory operators apply unchanged.

``data_dir`` is either a folder of landing tables or an
``mdspark.sources.uploads.UploadFiles`` naming a topology file and its
directory of trajectory files on storage; both give the same two upload
tables.

Writing jobs take an output folder; when none is given they write below the
session's working folder (``spark.checkpoint.dir``), a new folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdspark.operators import energy, geometry, hbonds, imaging, rmsd, select, structure
from mdspark.operators.blocks import frame_blocks
from mdspark.operators.trajectory import join_sized, task_count
from mdspark.session import fresh_dir, stored
from mdspark.sinks import binary, text
from mdspark.sources import topology as topo
from mdspark.sources import trajectory as traj
from mdspark.plans.tables import Tables

RUN = ["topology_file_id", "run_name"]
LOADED = ["topology_file_id", "run_name", "frame", "atom_id", "atom_name", "res_name", "res_id", "mol_id", "x", "y", "z"]


def uploads(spark: SparkSession, data_dir):
    """The upload tables of ``data_dir``: a table folder, or raw files as is."""
    if hasattr(data_dir, "topology_files") and hasattr(data_dir, "trajectory_files"):
        return data_dir
    return Tables(spark, data_dir)


def _out(spark: SparkSession, name: str, path: str | None) -> str:
    return path or fresh_dir(spark, name)


# Topology -------------------------------------------------------------------


def ingest_topology(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every upload into typed atoms; write atoms and the quarantine list."""
    files = uploads(spark, data_dir).topology_files
    parsed = topo.per_file(files)
    atoms = topo.topology_atoms(parsed.filter(F.col("valid")))
    out_dir = _out(spark, "ingest_topology", out_dir)
    atoms.write.mode("overwrite").parquet(f"{out_dir}/atoms")
    parsed.filter(~F.col("valid")).select("file_id", "file_name", "reason").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )
    return spark.read.parquet(f"{out_dir}/atoms")


def topology_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return topo.topology_problems(uploads(spark, data_dir).topology_files).select("file_id", "file_name")


def residue_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return topo.residue_spans(topo.valid_files(uploads(spark, data_dir).topology_files))


def molecule_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return topo.molecule_spans(topo.valid_files(uploads(spark, data_dir).topology_files))


def topology_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return topo.topology_box(topo.valid_files(uploads(spark, data_dir).topology_files))


# Trajectory files -------------------------------------------------------------


def trajectory_file_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return traj.trajectory_file_frames(uploads(spark, data_dir).trajectory_files)


def ingest_trajectory_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, time_byte_order: str = "little"
) -> DataFrame:
    """Decode every readable file; write the coordinates and the quarantine list."""
    files = uploads(spark, data_dir).trajectory_files
    rows = traj.ingest_trajectory_files(files, time_byte_order)
    out_dir = _out(spark, "ingest_trajectory_files", out_dir)
    rows.write.mode("overwrite").parquet(f"{out_dir}/coords")
    traj.unreadable_files(files).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/coords")


def check_atom_counts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    t = uploads(spark, data_dir)
    valid = topo.valid_files(t.topology_files).select("file_id", "n_atoms")
    out = traj.check_atom_counts(traj.trajectory_file_frames(t.trajectory_files), valid)
    if strict:
        traj.assert_atom_counts(out)
    return out


def concat_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    return traj.concat_trajectories(uploads(spark, data_dir).trajectory_files)


def stitch_trajectory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join each run's files in name order, for names without a usable frame number.

    Writes the trajectory (``coords``) and the files that can't be read
    (``quarantine``).
    """
    files = uploads(spark, data_dir).trajectory_files
    out_dir = _out(spark, "stitch_trajectory", out_dir)
    positions = stored(traj.file_positions(files), "file-positions")
    traj.stitch_trajectory(files, positions).write.mode("overwrite").parquet(f"{out_dir}/coords")
    unreadable = traj.unreadable_files(files).filter(F.col("reason") != traj.NO_NUMBER)
    unreadable.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/coords")


def load_labelled(topology_files: DataFrame, trajectory_files: DataFrame) -> DataFrame:
    """The labelled trajectory of every valid topology and its fitting files.

    A file is used when its topology is valid, its header parses, it holds
    every announced record, and its atom count equals the topology's.  Of
    copies that bring the same frame, the file with the smallest id counts.
    Each body is read and decoded once, in the task that scans it; only
    coordinate rows are joined and shuffled.  The result is clustered by
    ``(topology_file_id, run_name, frame)`` for the per-frame analyses.
    """
    parsed = topo.valid_files(topology_files)
    counts = parsed.select("file_id", F.col("n_atoms").alias("file_atoms"))
    atoms = topo.topology_atoms(parsed).join(counts, "file_id").withColumnRenamed("file_id", "topology_file_id")
    labelled = traj.run_coordinates(trajectory_files).join(atoms, ["topology_file_id", "file_atoms", "atom_id"])
    labels = ["atom_name", "res_name", "res_id", "mol_id"]
    return (
        labelled.repartition(*RUN, "frame")
        .groupBy(*RUN, "frame", "atom_id", *labels)
        .agg(*[F.min_by(c, "file_id").alias(c) for c in ("x", "y", "z")])
        .select(*LOADED)
    )


def load_trajectory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled trajectory table and return it as read back.

    Writing it is also what cuts the lineage: the end-to-end jobs read the
    stored table instead of decoding the binary files again.
    """
    t = uploads(spark, data_dir)
    path = _out(spark, "load_trajectory", out_dir)
    load_labelled(t.topology_files, t.trajectory_files).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_dry_trajectory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, time_byte_order: str = "little"
) -> DataFrame:
    """Write every usable trajectory file again without its water.

    Writes the files themselves (``files``, listed in ``written``) and the
    atoms they hold, numbered as in the files (``atoms``).
    """
    t = uploads(spark, data_dir)
    out_dir = _out(spark, "export_dry_trajectory", out_dir)
    parsed = topo.valid_files(t.topology_files)
    atoms = topo.topology_atoms(parsed).withColumnRenamed("file_id", "topology_file_id")
    binary.kept_atoms(atoms).write.mode("overwrite").parquet(f"{out_dir}/atoms")
    kept = spark.read.parquet(f"{out_dir}/atoms")
    counts = parsed.select(F.col("file_id").alias("topology_file_id"), F.col("n_atoms").alias("file_atoms"))
    numbered = t.trajectory_files.filter(traj.first_frame(F.col("file_name")).isNotNull())
    dry = stored(binary.dry_files(numbered, kept, counts, time_byte_order), "dry-trajectory")
    binary.write_bodies(dry, f"{out_dir}/files").write.mode("overwrite").parquet(f"{out_dir}/written")
    return dry


def _as_runs(loaded: DataFrame) -> DataFrame:
    """Pack ``(topology_file_id, run_name)`` into the run key of the operators."""
    return loaded.withColumn("run_id", F.struct(*[F.col(c) for c in RUN]))


def _from_runs(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(F.col("run_id.topology_file_id").alias("topology_file_id"), F.col("run_id.run_name").alias("run_name"), *cols)


def _loaded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_runs(load_trajectory(spark, data_dir))


def _boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run key: the box of its topology."""
    t = uploads(spark, data_dir)
    box = topo.topology_box(topo.valid_files(t.topology_files)).withColumnRenamed("file_id", "topology_file_id")
    return box


def _run_boxes(loaded_runs: DataFrame, box: DataFrame) -> DataFrame:
    runs = loaded_runs.select("run_id", F.col("run_id.topology_file_id").alias("topology_file_id")).distinct()
    return runs.join(box, "topology_file_id").select("run_id", "box_x", "box_y", "box_z")


def _every_frame(rows: DataFrame, values: DataFrame) -> DataFrame:
    """A row for each frame of ``rows``, null where ``values`` has none."""
    return rows.select("run_id", "frame").distinct().join(values, ["run_id", "frame"], "left")


def files_mask(spark: SparkSession, data_dir: str, mask: str = "@CA") -> DataFrame:
    pred = select.mask_predicate(mask)
    rows = load_trajectory(spark, data_dir).filter(~select.water_predicate() & pred)
    return rows.select(*[c for c in LOADED if c != "mol_id"])


def files_average_structure(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    rows = _loaded_runs(spark, data_dir).filter(~select.water_predicate())
    avg = stored(_from_runs(structure.average_structure(rows), "atom_id", "x", "y", "z"), "average-structure")
    text.write_table(text.table_lines(avg, ["x", "y", "z"], RUN), _out(spark, "files_average_structure", out_dir), RUN)
    return avg


def files_distance(
    spark: SparkSession, data_dir: str, i: int = 1, j: int = 10,
    start: int | None = None, end: int | None = None, step: int = 1, out_dir: str | None = None,
) -> DataFrame:
    rows = _loaded_runs(spark, data_dir).filter(~select.water_predicate())
    if start is not None or end is not None or step != 1:
        rows = rows.filter(select.frames_predicate(start or 1, end if end is not None else 2**31 - 1, step))
    out = stored(_from_runs(_every_frame(rows, geometry.distance(rows, i, j)), "frame", "distance"), "distance")
    text.write_series(text.series_lines(out, "distance", RUN), _out(spark, "files_distance", out_dir), RUN)
    return out


def files_angle(
    spark: SparkSession, data_dir: str, a: int = 1, b: int = 5, c: int = 8, unit: str = "degrees",
    out_dir: str | None = None,
) -> DataFrame:
    rows = _loaded_runs(spark, data_dir)
    out = stored(_from_runs(_every_frame(rows, geometry.angle(rows, a, b, c, unit)), "frame", "angle"), "angle")
    text.write_series(text.series_lines(out, "angle", RUN), _out(spark, "files_angle", out_dir), RUN)
    return out


def files_rmsd_atoms(spark: SparkSession, data_dir: str, atom_name: str = "CA", out_dir: str | None = None) -> DataFrame:
    solute = _loaded_runs(spark, data_dir).filter(~select.water_predicate())
    rows = solute.filter(select.atom_name() == atom_name.strip())
    out = stored(_from_runs(rmsd.best_fit_rmsd(rows, solute), "frame", "rmsd"), "rmsd")
    text.write_series(text.series_lines(out, "rmsd", RUN), _out(spark, "files_rmsd_atoms", out_dir), RUN)
    return out


def files_rmsd_residues(spark: SparkSession, data_dir: str, n: int | None = None, out_dir: str | None = None) -> DataFrame:
    solute = _loaded_runs(spark, data_dir).filter(~select.water_predicate())
    rows = solute if n is None else solute.filter(F.col("res_id") <= n)
    out = stored(_from_runs(rmsd.best_fit_rmsd(rows, solute), "frame", "rmsd"), "rmsd")
    text.write_series(text.series_lines(out, "rmsd", RUN), _out(spark, "files_rmsd_residues", out_dir), RUN)
    return out


def files_dihedrals(spark: SparkSession, data_dir: str, max_res: int | None = None, out_dir: str | None = None) -> DataFrame:
    rows = _loaded_runs(spark, data_dir).filter(select.backbone_predicate(max_res))
    tors = stored(geometry.backbone_dihedrals(rows.repartition("run_id", "frame")), "dihedrals")
    report = _from_runs(geometry.dihedral_report(tors), "frame", "line")
    text.write_series(text.series_lines(report, "line", RUN), _out(spark, "files_dihedrals", out_dir), RUN)
    return _from_runs(tors, "frame", "res_id", "phi", "psi", "omega")


def files_hydrogen_bonds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_dist: float = hbonds.HBOND_MIN_DIST,
    max_dist: float = hbonds.HBOND_MAX_DIST, min_angle: float = hbonds.HBOND_MIN_ANGLE,
) -> DataFrame:
    loaded = _loaded_runs(spark, data_dir)
    solute = loaded.filter(~select.water_predicate())
    t = uploads(spark, data_dir)
    atoms = topo.ingest_topology(t.topology_files).withColumnRenamed("file_id", "system_id")
    rows = solute.filter(select.polar_predicate()).withColumn("system_id", F.col("topology_file_id"))
    bonds = hbonds.hydrogen_bonds(rows, hbonds.all_donors(atoms), atoms, min_dist, max_dist, min_angle)
    out = stored(_from_runs(bonds, "frame", "acceptor_id", "donor_id", "h_id", "label", "distance", "angle"), "bonds")
    text.write_hbonds(out, _out(spark, "files_hydrogen_bonds", out_dir), [*RUN, "frame"])
    return out


def residue_energies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Electrostatic energy between every two residues, ions included, as mean and spread over a run.

    Successive residues of one molecule are bonded and left out.  Writes the
    energies (``energies``) and the topology files without usable charges
    (``quarantine``).
    """
    t = uploads(spark, data_dir)
    path = _out(spark, "residue_energies", out_dir)
    charged = topo.atom_charges(t.topology_files).withColumnRenamed("file_id", "topology_file_id")
    named = t.topology_files.select(F.col("file_id").alias("topology_file_id"), "file_name")
    named.join(charged, "topology_file_id", "left_anti").write.mode("overwrite").parquet(f"{path}/quarantine")

    atoms = topo.ingest_topology(t.topology_files).withColumnRenamed("file_id", "topology_file_id").filter(~select.water_predicate())
    charges = charged.select("topology_file_id", F.posexplode("charges").alias("at", "charge")).withColumn("atom_id", F.col("at") + 1)
    labels = atoms.join(charges, ["topology_file_id", "atom_id"]).groupBy("topology_file_id").agg(
        F.array_sort(F.collect_list(F.struct("atom_id", "res_id", "charge"))).alias("atoms")
    ).select("topology_file_id", F.col("atoms.res_id").alias("residues"), F.col("atoms.charge").alias("charges"))
    dry = _loaded_runs(spark, data_dir).filter(~select.water_predicate())
    blocks = join_sized(frame_blocks(dry, ["topology_file_id"]), labels, "topology_file_id", 2 * F.size("charges"))
    found = _from_runs(energy.mean_energies(blocks, "struct<topology_file_id:bigint,run_name:string>"), "res_a", "res_b", "energy", "spread", "n_frames")

    molecule = atoms.groupBy("topology_file_id", "res_id").agg(F.coalesce(F.min("mol_id"), F.lit(0)).alias("mol"))
    following = molecule.select("topology_file_id", (F.col("res_id") - 1).alias("res_id"), "mol")
    bonded = molecule.join(following, ["topology_file_id", "res_id", "mol"]).select(
        "topology_file_id", F.col("res_id").alias("res_a"), (F.col("res_id") + 1).alias("res_b"))
    found.join(bonded, ["topology_file_id", "res_a", "res_b"], "left_anti").select(
        *RUN, "res_a", "res_b", "energy", "spread", "n_frames"
    ).write.mode("overwrite").parquet(f"{path}/energies")
    return spark.read.parquet(f"{path}/energies")


def files_auto_image_pdb(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    loaded = _loaded_runs(spark, data_dir)
    boxes = _run_boxes(loaded, _boxes(spark, data_dir))
    by_frame = loaded.repartition(task_count(spark, loaded.count()), "run_id", "frame")
    imaged = imaging.auto_image_labelled(by_frame, boxes, "fold")
    lines = text.pdb_lines(imaged, ["run_id", "frame"])
    out = stored(_from_runs(lines, "frame", "line_no", "line"), "pdb-lines")
    text.write_pdb(out, _out(spark, "files_auto_image_pdb", out_dir), [*RUN, "frame"])
    return out


def files_imaged_extent(spark: SparkSession, data_dir: str, out_dir: str | None = None, frames_per_group: int = 1) -> DataFrame:
    loaded = _loaded_runs(spark, data_dir)
    boxes = _run_boxes(loaded, _boxes(spark, data_dir))
    # Water matters only where it belongs to the molecule that is centred.
    needed = loaded.filter(~select.water_predicate() | (F.col("mol_id") == 1))
    cols = ["max_x", "max_y", "max_z", "min_x", "min_y", "min_z"]
    ext = stored(_from_runs(imaging.imaged_extent(needed, boxes, frames_per_group), "atom_id", *cols), "extent")
    text.write_table(text.table_lines(ext, cols, RUN), _out(spark, "files_imaged_extent", out_dir), RUN)
    return ext
