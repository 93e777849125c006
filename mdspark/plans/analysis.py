"""Trajectory analyses over a folder of ingested tables.

Each job takes ``(spark, data_dir, **parameters)`` and returns a lazy
DataFrame over the whole ``coords`` table of that folder; nothing is
collected.  ``data_dir`` holds ``coords``, ``runs``, ``atoms`` and
``systems`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdspark.operators import geometry, hbonds, imaging, quality, rmsd, select, structure
from mdspark.operators import trajectory as T
from mdspark.plans.tables import Tables
from mdspark.session import fresh_dir, stored
from mdspark.sinks import text
from mdspark.sources import atom_records


def _labelled(spark: SparkSession, data_dir: str, atom_filter=None, cluster=T.BY_FRAME) -> DataFrame:
    t = Tables(spark, data_dir)
    tasks = T.task_count(spark, t.coords.count()) if cluster else None
    return T.attach_topology(t.coords, t.runs, t.atoms, atom_filter=atom_filter, cluster=cluster, tasks=tasks)


def _masked(df: DataFrame) -> DataFrame:
    return df.select(*T.MASKED)


def clean_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return T.clean_runs(t.runs, t.systems)


def attach_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir)


def sort_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return select.sort_trajectory(T.dedup(t.coords, cluster=None))


def mask_atoms(spark: SparkSession, data_dir: str, mask: str = "@CA,N") -> DataFrame:
    if not mask.strip().startswith("@"):
        raise ValueError(f"atom mask must start with '@': {mask!r}")
    return _masked(_labelled(spark, data_dir, select.mask_predicate(mask)))


def mask_residues(spark: SparkSession, data_dir: str, mask: str = "/GLY,ALA,PRO") -> DataFrame:
    if not mask.strip().startswith("/"):
        raise ValueError(f"residue mask must start with '/': {mask!r}")
    return _masked(_labelled(spark, data_dir, select.mask_predicate(mask)))


def mask_range(spark: SparkSession, data_dir: str, mask: str = "%2-4 @CA,C") -> DataFrame:
    if not mask.strip().startswith("%"):
        raise ValueError(f"range mask must start with '%': {mask!r}")
    return _masked(_labelled(spark, data_dir, select.mask_predicate(mask)))


def select_frames(spark: SparkSession, data_dir: str, start: int = 2, end: int = 20, step: int = 3) -> DataFrame:
    t = Tables(spark, data_dir)
    return T.dedup(t.coords.filter(select.frames_predicate(start, end, step)), cluster=None)


def select_residue(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return _masked(_labelled(spark, data_dir, F.col("res_id") == n))


def select_atom(spark: SparkSession, data_dir: str, i: int = 5) -> DataFrame:
    t = Tables(spark, data_dir)
    return T.dedup(t.coords.filter(F.col("atom_id") == i), cluster=None)


def strip_water(spark: SparkSession, data_dir: str) -> DataFrame:
    return _masked(_labelled(spark, data_dir, ~select.water_predicate()))


def select_backbone(spark: SparkSession, data_dir: str, max_res: int | None = None) -> DataFrame:
    return _masked(_labelled(spark, data_dir, select.backbone_predicate(max_res)))


def select_polar(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _labelled(spark, data_dir, select.polar_predicate())
    return _masked(rows).withColumn("is_acceptor", select.acceptor_predicate())


def select_leading(spark: SparkSession, data_dir: str, n: int = 3, unit: str = "residues") -> DataFrame:
    return _masked(_labelled(spark, data_dir, select.leading_predicate(n, unit)))


def preview(spark: SparkSession, data_dir: str, n: int = 20, mask: str | None = None) -> DataFrame:
    """The first ``n`` rows, out of the first ``n`` frames that hold a selected atom.

    Every such frame has a row, so no later frame is reached, and only these
    frames' rows are deduplicated and sorted.
    """
    t = Tables(spark, data_dir)
    pred = select.mask_predicate(mask) if mask else F.lit(True)
    first = select.first_frames(_selected(spark, data_dir, pred), n)
    rows = t.coords.join(first, ["run_id", "frame"], "left_semi")
    return select.preview(_masked(T.attach_topology(rows, t.runs, t.atoms, pred)), n)


def frame_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every frame; writes it, and apart the rows of frames fit for
    analysis (``coords``) and of the others (``quarantine``)."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or fresh_dir(spark, "frame_quality")
    quality.frame_quality(t.coords, t.runs, t.systems).write.mode("overwrite").parquet(f"{out_dir}/quality")
    status = spark.read.parquet(f"{out_dir}/quality")
    good, held = quality.quarantine(t.coords, status)
    good.write.mode("overwrite").parquet(f"{out_dir}/coords")
    held.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return status


def frame_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.frame_gaps(Tables(spark, data_dir).coords)


def average_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = T.dedup(Tables(spark, data_dir).coords, cluster=None)
    return structure.average_structure(rows)


def coordinate_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.coordinate_extent(Tables(spark, data_dir).coords)


def centroid(spark: SparkSession, data_dir: str, mask: str | None = None) -> DataFrame:
    pred = select.mask_predicate(mask) if mask else None
    return structure.centroid(_labelled(spark, data_dir, pred))


def center(spark: SparkSession, data_dir: str, mask: str | None = None) -> DataFrame:
    pred = select.mask_predicate(mask) if mask else None
    return structure.center(_labelled(spark, data_dir, pred))


def pair_with_reference(spark: SparkSession, data_dir: str, frame: int | None = None) -> DataFrame:
    coords = Tables(spark, data_dir).coords
    tasks = T.task_count(spark, coords.count())
    return structure.pair_with_reference(T.dedup(coords, tasks=tasks), frame)


def _selected(spark: SparkSession, data_dir: str, atom_filter) -> DataFrame:
    """Labelled rows of a selection, deduplication left to the consumer."""
    t = Tables(spark, data_dir)
    topo = T.topology_atoms(t.atoms).filter(atom_filter)
    coords = t.coords.select(*T.KEY, *T.XYZ)
    return T.join_dimension(coords, T.run_systems(t.runs), "run_id").join(topo, ["system_id", "atom_id"])


def _solute_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(run_id, frame)`` of every frame with a water-free row.

    Reads only the key columns and aggregates map-side, so this second pass
    over ``coords`` moves one row per frame and task, not the trajectory.
    """
    return _selected(spark, data_dir, ~select.water_predicate()).select("run_id", "frame").distinct()


def rmsd_atoms(spark: SparkSession, data_dir: str, atom_name: str = "CA") -> DataFrame:
    """Best-fit RMSD over atoms of one name, a row for every water-free frame."""
    pred = ~select.water_predicate() & (select.atom_name() == atom_name.strip())
    return rmsd.best_fit_rmsd(_selected(spark, data_dir, pred), _solute_frames(spark, data_dir))


def rmsd_residues(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Best-fit RMSD over residues 1 to ``n`` (all by default)."""
    pred = ~select.water_predicate()
    if n is not None:
        pred = pred & (F.col("res_id") <= n)
    return rmsd.best_fit_rmsd(_selected(spark, data_dir, pred), _solute_frames(spark, data_dir))


def distance(spark: SparkSession, data_dir: str, i: int = 1, j: int = 10) -> DataFrame:
    return geometry.distance(Tables(spark, data_dir).coords, i, j)


def distance_by_name(
    spark: SparkSession, data_dir: str, name1: str = "CA", res1: int = 1, name2: str = "CA", res2: int = 3
) -> DataFrame:
    pred = ((select.atom_name() == name1) & (F.col("res_id") == res1)) | (
        (select.atom_name() == name2) & (F.col("res_id") == res2)
    )
    t = Tables(spark, data_dir)
    rows = T.join_dimension(t.coords, T.run_systems(t.runs), "run_id").join(
        T.topology_atoms(t.atoms).filter(pred), ["system_id", "atom_id"]
    )
    return geometry.distance_by_name(rows, name1, res1, name2, res2)


def distance_between(
    spark: SparkSession, data_dir: str, mask1: str = "%1-2 @N,CA,C", mask2: str = "%3-4 @N,CA,C"
) -> DataFrame:
    pred = select.mask_predicate(mask1) | select.mask_predicate(mask2)
    return geometry.distance_between(_labelled(spark, data_dir, pred), mask1, mask2)


def angle(spark: SparkSession, data_dir: str, a: int = 1, b: int = 5, c: int = 8, unit: str = "degrees") -> DataFrame:
    return geometry.angle(Tables(spark, data_dir).coords, a, b, c, unit)


def dihedral(spark: SparkSession, data_dir: str, a: int = 1, b: int = 5, c: int = 8, d: int = 10) -> DataFrame:
    return geometry.dihedral(Tables(spark, data_dir).coords, a, b, c, d)


def backbone_dihedrals(
    spark: SparkSession, data_dir: str, max_res: int | None = None, by_molecule: bool = False
) -> DataFrame:
    rows = _labelled(spark, data_dir, select.backbone_predicate(max_res))
    return geometry.backbone_dihedrals(rows, by_molecule)


def dihedral_report(spark: SparkSession, data_dir: str, max_res: int | None = None) -> DataFrame:
    return geometry.dihedral_report(backbone_dihedrals(spark, data_dir, max_res))


def wrap_coordinates(spark: SparkSession, data_dir: str, mode: str = "fold") -> DataFrame:
    t = Tables(spark, data_dir)
    return imaging.wrap_coordinates(T.dedup(t.coords, cluster=None), imaging.run_boxes(t.runs, t.systems), mode)


def auto_image(spark: SparkSession, data_dir: str, mode: str = "fold") -> DataFrame:
    t = Tables(spark, data_dir)
    return imaging.auto_image(_labelled(spark, data_dir), imaging.run_boxes(t.runs, t.systems), mode)


def imaged_extent(spark: SparkSession, data_dir: str, frames_per_group: int = 1) -> DataFrame:
    t = Tables(spark, data_dir)
    # Water matters only where it belongs to the molecule that is centred.
    needed = ~select.water_predicate() | (F.col("mol_id") == 1)
    return imaging.imaged_extent(_labelled(spark, data_dir, needed), imaging.run_boxes(t.runs, t.systems), frames_per_group)


def donor_pairs(spark: SparkSession, data_dir: str, name_width: int = hbonds.NAME_WIDTH) -> DataFrame:
    return hbonds.donor_pairs(Tables(spark, data_dir).atoms, name_width)


def terminal_donors(spark: SparkSession, data_dir: str, name_width: int = hbonds.NAME_WIDTH) -> DataFrame:
    return hbonds.terminal_donors(Tables(spark, data_dir).atoms, name_width)


def all_donors(spark: SparkSession, data_dir: str, name_width: int = hbonds.NAME_WIDTH) -> DataFrame:
    return hbonds.all_donors(Tables(spark, data_dir).atoms, name_width)


def locate_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    # Repeated deliveries collapse in the aggregate that pairs the positions,
    # so only rows of hydrogens and donors are ever shuffled.
    rows = T.join_dimension(t.coords.select(*T.KEY, *T.XYZ), T.run_systems(t.runs), "run_id")
    return hbonds.locate_donors(rows, hbonds.all_donors(t.atoms))


def pairs_within(
    spark: SparkSession, data_dir: str, mask_a: str = "@O", mask_b: str = "@N", lo: float = 2.5, hi: float = 3.5
) -> DataFrame:
    pred = select.mask_predicate(mask_a) | select.mask_predicate(mask_b)
    return hbonds.pairs_within(_labelled(spark, data_dir, pred), mask_a, mask_b, lo, hi)


def hydrogen_bonds(
    spark: SparkSession, data_dir: str, min_dist: float = hbonds.HBOND_MIN_DIST,
    max_dist: float = hbonds.HBOND_MAX_DIST, min_angle: float = hbonds.HBOND_MIN_ANGLE,
) -> DataFrame:
    """Hydrogen bonds of every frame under the given limits (Ångström, degrees)."""
    t = Tables(spark, data_dir)
    rows = _selected(spark, data_dir, ~select.water_predicate() & select.polar_predicate())
    return hbonds.hydrogen_bonds(
        rows, hbonds.all_donors(t.atoms), T.topology_atoms(t.atoms), min_dist, max_dist, min_angle
    )


def hbond_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return hbonds.hbond_occupancy(hydrogen_bonds(spark, data_dir), t.coords)


def read_atom_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the good lines; writes the bad ones to ``quarantine``."""
    lines = Tables(spark, data_dir).atom_lines
    out_dir = out_dir or fresh_dir(spark, "read_atom_records")
    atom_records.bad_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return atom_records.read_atom_records(lines)


def write_pdb(spark: SparkSession, data_dir: str, out_dir: str | None = None, mask: str | None = None) -> DataFrame:
    pred = select.mask_predicate(mask) if mask else None
    lines = stored(text.pdb_lines(_labelled(spark, data_dir, pred)), "pdb-lines")
    text.write_pdb(lines, out_dir or fresh_dir(spark, "write_pdb"))
    return lines


def write_hbonds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return text.write_hbonds(stored(hydrogen_bonds(spark, data_dir), "bonds"), out_dir or fresh_dir(spark, "write_hbonds"))


def write_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The RMSD series of every run, one line per frame."""
    lines = text.series_lines(stored(rmsd_atoms(spark, data_dir), "rmsd"), "rmsd")
    text.write_series(lines, out_dir or fresh_dir(spark, "write_series"))
    return lines


def write_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The average structure of every run, as text lines and as a typed table."""
    path = out_dir or fresh_dir(spark, "write_table")
    avg = average_structure(spark, data_dir)
    avg.write.mode("overwrite").parquet(f"{path}/table")
    stored = spark.read.parquet(f"{path}/table")
    lines = text.table_lines(stored, ["x", "y", "z"])
    text.write_table(lines, f"{path}/text")
    return lines
