"""Jobs on how molecules hold together and move, over complete frames only.

A frame that is cut off or holds a NaN would bend every average, so each job
first lists the complete frames (one narrow pass over the key columns) and
works on those.  ``data_dir`` is as in ``mdspark.plans.analysis``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mdspark.operators import (
    bridges, density, hbonds, imaging, kinetics, motion, pockets, principal, quality, relaxation, rmsd, secondary, select, states, surface,
)
from mdspark.operators import trajectory as T
from mdspark.operators.blocks import frame_blocks
from mdspark.operators.frames import number_frames, unbroken_series
from mdspark.plans import analysis
from mdspark.plans.tables import Tables
from mdspark.session import checkpointed, fresh_dir, stored

BACKBONE = ("N", "CA", "C", "C5'", "C4'", "C3'")
# One atom per residue traces the chain: of an amino acid, or of a nucleotide.
TRACE = ("CA", "C4'")


def _complete_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(run_id, frame)`` of the frames fit for analysis, stored."""
    t = Tables(spark, data_dir)
    status = quality.frame_quality(t.coords, t.runs, t.systems)
    return checkpointed(status.filter(F.col("status") == quality.STATUS_COMPLETE).select("run_id", "frame"))


def _rows(spark: SparkSession, data_dir: str, frames: DataFrame, atoms: DataFrame | None = None,
          atom_filter: Column | None = None) -> DataFrame:
    """Labelled rows of the given frames, one per atom."""
    t = Tables(spark, data_dir)
    tasks = T.task_count(spark, t.coords.count())
    labelled = T.attach_topology(t.coords, t.runs, t.atoms if atoms is None else atoms, atom_filter, tasks=tasks)
    return labelled.join(frames, ["run_id", "frame"], "left_semi")


def _molecule_atoms(atoms: DataFrame) -> DataFrame:
    """Topology atoms without residues of a single atom (ions)."""
    size = F.count(F.lit(1)).over(Window.partitionBy("system_id", "res_id"))
    return T.topology_atoms(atoms).withColumn("size", size).filter("size > 1").drop("size")


def _solute_atoms(atoms: DataFrame) -> DataFrame:
    """Topology atoms without water and ions."""
    return _molecule_atoms(atoms).filter(~select.water_predicate())


def radius_of_gyration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compactness of the solute in every complete frame; it grows when a molecule unfolds."""
    return _gyration(spark, data_dir, _complete_frames(spark, data_dir))


def _gyration(spark: SparkSession, data_dir: str, frames: DataFrame) -> DataFrame:
    return motion.radius_of_gyration(_rows(spark, data_dir, frames, _solute_atoms(Tables(spark, data_dir).atoms)))


def align_trajectory(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = BACKBONE, out_dir: str | None = None
) -> DataFrame:
    """Every complete frame laid over its run's first one by the backbone; writes the moved rows."""
    frames = _complete_frames(spark, data_dir)
    rows = _rows(spark, data_dir, frames, atom_filter=~select.water_predicate())
    path = out_dir or fresh_dir(spark, "align_trajectory")
    motion.turn_frames(rows, _turns(spark, data_dir, frames, names)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _turns(spark: SparkSession, data_dir: str, frames: DataFrame, names: tuple[str, ...] = BACKBONE) -> DataFrame:
    """How each of the ``frames`` moves to lie over its run's first one."""
    fit = ~select.water_predicate() & select.atom_name().isin([name.strip() for name in names])
    refs = frames.groupBy("run_id").agg(F.min("frame").alias("ref_frame"))
    return motion.frame_turns(_rows(spark, data_dir, frames, atom_filter=fit), refs)


def residue_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each residue strays from its mean position: the flexible parts of a molecule."""
    t = Tables(spark, data_dir)
    labels = T.run_systems(t.runs).join(T.topology_atoms(t.atoms), "system_id").select("run_id", "atom_id", "res_id", "res_name")
    return motion.residue_fluctuation(align_trajectory(spark, data_dir), labels)


def contact_map(spark: SparkSession, data_dir: str, cutoff: float = 4.5) -> DataFrame:
    """Residues that touch, by atoms other than hydrogen, and the share of frames in which they do."""
    frames = _complete_frames(spark, data_dir)
    heavy = ~select.water_predicate() & ~select.atom_name().startswith("H")
    return motion.contact_map(_rows(spark, data_dir, frames, atom_filter=heavy), frames, cutoff)


def hbond_lifetimes(
    spark: SparkSession, data_dir: str, min_dist: float = hbonds.HBOND_MIN_DIST,
    max_dist: float = hbonds.HBOND_MAX_DIST, min_angle: float = hbonds.HBOND_MIN_ANGLE,
) -> DataFrame:
    """Every unbroken stretch of complete frames that hold a hydrogen bond.

    A missing or incomplete frame doesn't end a stretch; a complete frame
    without the bond does.
    """
    ranks = number_frames(_complete_frames(spark, data_dir))
    key = ["run_id", "acceptor_id", "donor_id", "label"]
    bonds = analysis.hydrogen_bonds(spark, data_dir, min_dist, max_dist, min_angle).select(*key, "frame").distinct()
    series = unbroken_series(bonds.join(ranks, ["run_id", "frame"]), key)
    steps = Tables(spark, data_dir).runs.select("run_id", "dt_ps").dropDuplicates(["run_id"])
    return T.join_dimension(series, steps, "run_id").select(
        "run_id", "acceptor_id", "donor_id", "first_frame", "last_frame",
        (F.col("last_rank") - F.col("first_rank") + 1).cast("int").alias("n_frames"),
        ((F.col("last_frame") - F.col("first_frame") + 1) * F.col("dt_ps")).alias("duration_ps"),
        "label",
    )


def water_diffusion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean squared displacement of water since each run's start.

    Writes it (``displacement``) and each run's diffusion coefficient
    (``coefficients``): a sixth of the slope of the displacement over time.
    """
    t = Tables(spark, data_dir)
    ranks = number_frames(_complete_frames(spark, data_dir))
    oxygen = select.water_predicate() & (select.atom_name() == "O")
    rows = analysis._labelled(spark, data_dir, oxygen).join(ranks, ["run_id", "frame"])
    rows = rows.select("run_id", "frame", "rank", "atom_id", *T.XYZ)
    moved = motion.followed_displacement(rows, imaging.run_boxes(t.runs, t.systems))
    first = ranks.filter("rank = 0").select("run_id", F.col("frame").alias("first"))
    steps = t.runs.select("run_id", "dt_ps").dropDuplicates(["run_id"]).join(first, "run_id")
    path = out_dir or fresh_dir(spark, "water_diffusion")
    time = (F.col("frame") - F.col("first")) * F.col("dt_ps")
    T.join_dimension(moved, steps, "run_id").select("run_id", "frame", time.alias("time_ps"), "msd").write.mode(
        "overwrite"
    ).parquet(f"{path}/displacement")
    series = spark.read.parquet(f"{path}/displacement")
    series.groupBy("run_id").agg((F.regr_slope("msd", "time_ps") / 6).alias("diffusion")).write.mode("overwrite").parquet(
        f"{path}/coefficients"
    )
    return series


def radial_distribution(
    spark: SparkSession, data_dir: str, a: tuple[str, str] = ("WAT", "O"), b: tuple[str, str] = ("WAT", "O"), bins: int = 50
) -> DataFrame:
    """How atoms ``b`` are layered around atoms ``a``, each given by residue and atom name."""
    t = Tables(spark, data_dir)

    def chosen(names: tuple[str, str]) -> Column:
        return (F.trim("res_name") == names[0].strip()) & (select.atom_name() == names[1].strip())

    rows = _rows(spark, data_dir, _complete_frames(spark, data_dir), atom_filter=chosen(a) | chosen(b))
    marked = rows.select("run_id", "frame", "atom_id", *T.XYZ, chosen(a).alias("in_a"), chosen(b).alias("in_b"))
    return motion.radial_distribution(marked, imaging.run_boxes(t.runs, t.systems), bins)


def secondary_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helix, strand, turn, bend or coil for every residue of every complete frame."""
    backbone = ~select.water_predicate() & select.atom_name().isin(*secondary.ATOMS)
    return secondary.secondary_structure(_rows(spark, data_dir, _complete_frames(spark, data_dir), atom_filter=backbone))


def solvent_exposure(spark: SparkSession, data_dir: str, probe: float = surface.PROBE) -> DataFrame:
    """How much of each residue is open to the solvent in every complete frame."""
    solute = _solute_atoms(Tables(spark, data_dir).atoms)
    return surface.solvent_exposure(_rows(spark, data_dir, _complete_frames(spark, data_dir), solute), probe)


def conformational_states(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = TRACE, cutoff: float = 0.5, out_dir: str | None = None
) -> DataFrame:
    """The conformational state of every complete frame, shared by all runs of a system.

    Writes the states of all frames (``states``), each state's founding frame
    (``founders``) and the frames per run and state (``visits``).
    """
    t = Tables(spark, data_dir)
    traced = ~select.water_predicate() & select.atom_name().isin([name.strip() for name in names])
    labelled = T.attach_topology(t.coords, t.runs, t.atoms, traced, keep_system=True)
    rows = labelled.join(_complete_frames(spark, data_dir), ["run_id", "frame"], "left_semi")
    found, founders = states.conformational_states(frame_blocks(rows, ["system_id"]), cutoff)
    path = out_dir or fresh_dir(spark, "conformational_states")
    found.write.mode("overwrite").parquet(f"{path}/states")
    founders.write.mode("overwrite").parquet(f"{path}/founders")
    found = spark.read.parquet(f"{path}/states")
    visits = found.groupBy("system_id", "run_id", "state").agg(F.count(F.lit(1)).alias("n_frames"))
    visits.write.mode("overwrite").parquet(f"{path}/visits")
    return found


def principal_motions(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The collective motions that explain most of each run's movement.

    Writes them (``components``) and every frame's place along each
    (``projections``).
    """
    t = Tables(spark, data_dir)
    traced = T.topology_atoms(t.atoms).filter(select.atom_name().isin(*TRACE)).select("system_id", "atom_id")
    traced = T.run_systems(t.runs).join(traced, "system_id").select("run_id", "atom_id")
    aligned = align_trajectory(spark, data_dir).join(traced, ["run_id", "atom_id"], "left_semi")
    components, projections = principal.principal_motions(frame_blocks(aligned), k)
    path = out_dir or fresh_dir(spark, "principal_motions")
    components.write.mode("overwrite").parquet(f"{path}/components")
    projections.write.mode("overwrite").parquet(f"{path}/projections")
    return spark.read.parquet(f"{path}/components")


def water_bridges(spark: SparkSession, data_dir: str, most: int = 3, out_dir: str | None = None) -> DataFrame:
    """Residues that water holds together, by up to ``most`` waters in a row.

    Writes them (``bridges``) and the share of each run's complete frames in
    which a pair is bridged (``shares``).
    """
    t = Tables(spark, data_dir)
    frames = _complete_frames(spark, data_dir)
    atoms = _molecule_atoms(t.atoms)
    polar = T.attach_topology(t.coords, t.runs, atoms, select.polar_predicate(), keep_system=True)
    donors = hbonds.all_donors(t.atoms).unionByName(bridges.water_donors(atoms))
    bonds = hbonds.hydrogen_bonds(polar.join(frames, ["run_id", "frame"], "left_semi"), donors, atoms)
    labels = T.run_systems(t.runs).join(atoms, "system_id").select("run_id", "atom_id", "res_id", select.water_predicate().alias("water"))
    path = out_dir or fresh_dir(spark, "water_bridges")
    bridges.water_bridges(bridges.residue_links(bonds, labels), most).write.mode("overwrite").parquet(f"{path}/bridges")
    found = spark.read.parquet(f"{path}/bridges")
    total = frames.groupBy("run_id").agg(F.count(F.lit(1)).alias("total"))
    held = found.groupBy("run_id", "res_a", "res_b").agg(F.count(F.lit(1)).alias("n_frames"))
    T.join_dimension(held, total, "run_id").select("run_id", "res_a", "res_b", (F.col("n_frames") / F.col("total")).alias("share")).write.mode(
        "overwrite"
    ).parquet(f"{path}/shares")
    return found


def state_kinetics(spark: SparkSession, data_dir: str, lags: tuple[int, ...] = (1, 2, 5, 10), out_dir: str | None = None) -> DataFrame:
    """How often, and how likely, a system changes between its states over given lags.

    Runs of one system with equal time steps count together.  Writes the
    changes (``changes``), each state's share in the long run (``shares``) and
    the relaxation times (``times``); sets of states that never reach each
    other are solved apart and named by their smallest state.
    """
    steps = Tables(spark, data_dir).runs.select("run_id", "dt_ps").dropDuplicates(["run_id"])
    labelled = T.join_dimension(conformational_states(spark, data_dir), steps, "run_id")
    solved = stored(kinetics.state_kinetics(kinetics.state_changes(labelled, lags)), "kinetics")
    path = out_dir or fresh_dir(spark, "state_kinetics")
    pool = kinetics.POOL
    parts = {
        "changes": solved.filter("kind = 'change'").select(
            *pool, F.col("one").alias("from_state"), F.col("other").alias("to_state"), "n_pairs", F.col("value").alias("probability")),
        "shares": solved.filter("kind = 'share'").select(*pool, F.col("one").alias("set"), F.col("other").alias("state"), F.col("value").alias("share")),
        "times": solved.filter("kind = 'time'").select(
            *pool, F.col("one").alias("set"), (F.col("value") * F.col("lag") * F.col("dt_ps")).alias("relaxation_ps")),
    }
    for name, rows in parts.items():
        rows.write.mode("overwrite").parquet(f"{path}/{name}")
    return spark.read.parquet(f"{path}/changes")


def bond_relaxation(
    spark: SparkSession, data_dir: str, pairs: tuple[tuple[str, str], ...] = relaxation.PAIRS, out_dir: str | None = None
) -> DataFrame:
    """How fast each residue's bond turns away from its direction within the molecule.

    Writes the correlation by lag (``correlation``) and how far the bond stays
    ordered in the end (``order``).
    """
    t = Tables(spark, data_dir)
    names = sorted({name.strip() for pair in pairs for name in pair})
    labels = T.run_systems(t.runs).join(T.topology_atoms(t.atoms).filter(select.atom_name().isin(names)), "system_id")
    aligned = align_trajectory(spark, data_dir).join(labels.select("run_id", "atom_id", "atom_name", "res_id"), ["run_id", "atom_id"])
    correlation, order = relaxation.relaxation(relaxation.bond_directions(aligned, pairs))
    steps = t.runs.select("run_id", "dt_ps").dropDuplicates(["run_id"])
    path = out_dir or fresh_dir(spark, "bond_relaxation")
    T.join_dimension(correlation, steps, "run_id").select(
        "run_id", "res_id", "lag", (F.col("lag") * F.col("dt_ps")).alias("time_ps"), "n_pairs", "correlation"
    ).write.mode("overwrite").parquet(f"{path}/correlation")
    order.write.mode("overwrite").parquet(f"{path}/order")
    return spark.read.parquet(f"{path}/correlation")


def solvent_density(
    spark: SparkSession, data_dir: str, atom: tuple[str, str] = ("WAT", "O"), reach: float = 8.0, edge: float = 0.5, out_dir: str | None = None
) -> DataFrame:
    """Where water, or the atom given by residue and name, gathers around the solute; writes the map."""
    t = Tables(spark, data_dir)
    frames = _complete_frames(spark, data_dir)
    chosen = (F.trim("res_name") == atom[0].strip()) & (select.atom_name() == atom[1].strip())
    needed = T.topology_atoms(t.atoms).filter(chosen).unionByName(_solute_atoms(t.atoms).filter(~chosen))
    rows = _rows(spark, data_dir, frames, needed).withColumn("solvent", chosen)
    path = out_dir or fresh_dir(spark, "solvent_density")
    turns = stored(_turns(spark, data_dir, frames), "frame-turns")
    found = density.solvent_density(rows.select("run_id", "frame", *T.XYZ, "solvent"), turns, imaging.run_boxes(t.runs, t.systems), reach, edge)
    found.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def binding_pockets(
    spark: SparkSession, data_dir: str, edge: float = 1.0, lines: int = 4, share: float = 0.5, out_dir: str | None = None
) -> DataFrame:
    """The pockets of each run's molecule where a ligand could bind.

    Writes them (``pockets``), how far each is open in every frame (``open``)
    and the cubes they are made of (``cubes``).
    """
    t = Tables(spark, data_dir)
    labels = T.run_systems(t.runs).join(_solute_atoms(t.atoms), "system_id").select("run_id", "atom_id", "atom_name")
    aligned = align_trajectory(spark, data_dir).join(labels, ["run_id", "atom_id"])
    found = pockets.binding_pockets(aligned, checkpointed(aligned.select("run_id", "frame").distinct()), edge, lines, share)
    path = out_dir or fresh_dir(spark, "binding_pockets")
    for name, rows in zip(("pockets", "open", "cubes"), found):
        rows.write.mode("overwrite").parquet(f"{path}/{name}")
    return spark.read.parquet(f"{path}/pockets")


def run_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per run that tells whether it is complete and stable.

    Writes the report (``report``) and the rows of frames that aren't
    complete, with their status (``quarantine``).
    """
    t = Tables(spark, data_dir)
    path = out_dir or fresh_dir(spark, "run_report")
    status = stored(quality.frame_quality(t.coords, t.runs, t.systems), "frame-status")
    quality.quarantine(t.coords, status)[1].write.mode("overwrite").parquet(f"{path}/quarantine")
    frames = status.filter(F.col("status") == quality.STATUS_COMPLETE).select("run_id", "frame")

    names = {"n_complete": quality.STATUS_COMPLETE, "n_truncated": quality.STATUS_TRUNCATED, "n_nan": quality.STATUS_NAN}
    counts = status.groupBy("run_id").agg(*[F.count_if(F.col("status") == s).alias(c) for c, s in names.items()])
    missing = quality.frame_gaps(t.coords).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_missing"))
    traced = ~select.water_predicate() & select.atom_name().isin(*TRACE)
    drift = rmsd.best_fit_rmsd(_rows(spark, data_dir, frames, atom_filter=traced), frames)
    drift = drift.groupBy("run_id").agg(F.max("rmsd").alias("max_rmsd"))
    radius = _gyration(spark, data_dir, frames).groupBy("run_id").agg(F.avg("radius").alias("mean_gyration"))
    bonds = analysis.hydrogen_bonds(spark, data_dir).join(frames, ["run_id", "frame"], "left_semi")
    bonds = bonds.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_bonds"))

    report = t.runs.dropDuplicates(["run_id"]).join(t.systems.select("system_id").distinct(), "system_id")
    for part in (counts, missing, drift, radius, bonds):
        report = report.join(part, "run_id", "left")
    number = {c: F.coalesce(F.col(c), F.lit(0)).cast("int") for c in (*names, "n_missing")}
    report.select(
        "run_id", F.trim("label").alias("label"), *[v.alias(c) for c, v in number.items()], "max_rmsd", "mean_gyration",
        F.try_divide(F.coalesce("n_bonds", F.lit(0)), number["n_complete"]).alias("mean_hbonds"),
    ).write.mode("overwrite").parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/report")
