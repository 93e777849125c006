"""End-to-end jobs over uploaded files against NumPy on the decoded frames.

The uploads are made up for the test: one topology row taken as it is from
the small tables, with trajectory files encoded here from random positions.
"""

from __future__ import annotations

import glob
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mdspark.plans import files
from mdspark.sources import netcdf
from mdspark.sources import topology as topo
from mdspark.sources.trajectory import AtomCountMismatch, assert_atom_counts

from test_rmsd import numpy_rmsd


class Uploads:
    """Upload tables held in memory."""

    def __init__(self, topology_files, trajectory_files):
        self.topology_files, self.trajectory_files = topology_files, trajectory_files


@pytest.fixture(scope="module")
def made(spark, small):
    """(uploads, atoms, positions by frame) with a copy, a cut file and one that doesn't fit."""
    topologies = spark.read.parquet(f"{small}/topology_files.parquet")
    valid = topo.valid_files(topologies).orderBy("n_atoms", "file_id").first()
    one = topologies.filter(F.col("file_id") == valid["file_id"])
    atoms = topo.ingest_topology(one).orderBy("atom_id").toPandas()
    rng = np.random.default_rng(5)
    n = len(atoms)
    first = rng.normal(scale=4, size=(1, n, 3)) + 20
    positions = (first + rng.normal(scale=0.4, size=(7, n, 3))).astype("f4").astype(float)
    a, b = netcdf.write_trajectory(positions[:4]), netcdf.write_trajectory(positions[4:])
    wrong = netcdf.write_trajectory(np.zeros((2, n + 1, 3)))
    rows = [
        (1, valid["file_id"], "up/r_md.0.nc", a), (2, valid["file_id"], "up/r_md.0.nc", a),
        (3, valid["file_id"], "up/r_md.4.nc", b), (4, valid["file_id"], "up/r_md.90.nc", b[:-5]),
        (5, valid["file_id"], "up/r_md.100.nc", wrong), (6, valid["file_id"], "up/r_md.200.nc", None),
    ]
    table = spark.createDataFrame(
        [(i, t, name, bytearray(body) if body else None) for i, t, name, body in rows],
        "file_id bigint, topology_file_id bigint, file_name string, body binary",
    ).withColumn("modified_at", F.current_timestamp())
    return Uploads(one, table), atoms, positions


def by_frame(df, col):
    return {r["frame"]: r[col] for r in df.collect()}


def test_every_fitting_file_is_loaded_once(spark, made):
    src, atoms, positions = made
    got = files.load_trajectory(spark, src).orderBy("frame", "atom_id").toPandas()
    assert len(got) == 7 * len(atoms)
    assert np.array_equal(got[["x", "y", "z"]].to_numpy().reshape(positions.shape), positions)
    assert got["atom_name"].tolist()[: len(atoms)] == atoms["atom_name"].tolist()
    assert set(got["run_name"]) == {"r"}


def test_strict_loads_name_the_file_that_does_not_fit(spark, made):
    src, atoms, _ = made
    (row,) = files.check_atom_counts(spark, src).collect()
    assert (row["file_id"], row["file_atoms"], row["topology_atoms"]) == (5, len(atoms) + 1, len(atoms))
    with pytest.raises(AtomCountMismatch, match="5"):
        files.check_atom_counts(spark, src, strict=True)
    many = spark.range(25).withColumnRenamed("id", "file_id")
    with pytest.raises(AtomCountMismatch, match="and 5 more"):
        assert_atom_counts(many)


def test_segments_keep_copies(spark, made):
    src, atoms, _ = made
    got = files.concat_trajectories(spark, src).groupBy("file_id").count().collect()
    n = len(atoms)
    assert {r["file_id"]: r["count"] for r in got} == {1: 4 * n, 2: 4 * n, 3: 3 * n, 5: 2 * (n + 1)}


def solute(atoms):
    return np.flatnonzero(atoms["res_name"].str.strip() != "WAT")


def test_distance_has_every_frame_and_writes_it(spark, made, tmp_path):
    src, atoms, positions = made
    i, j = solute(atoms)[[0, -1]]
    want = {f + 1: math.dist(p[i], p[j]) for f, p in enumerate(positions)}
    out = str(tmp_path / "distance")
    got = by_frame(files.files_distance(spark, src, i=int(i) + 1, j=int(j) + 1, out_dir=out), "distance")
    assert got == pytest.approx(want)
    (written,) = glob.glob(f"{out}/*/*/part-*")
    with open(written) as fh:
        assert [float(x) for x in fh] == pytest.approx([want[f] for f in sorted(want)], abs=1e-6)
    absent = by_frame(files.files_distance(spark, src, i=10**6, j=10**6 + 1, step=3), "distance")
    assert absent == {1: None, 4: None, 7: None}


def test_angle(spark, made):
    src, _, positions = made
    got = by_frame(files.files_angle(spark, src, 1, 2, 3, unit="radians"), "angle")
    for f, p in enumerate(positions, start=1):
        u, v = p[0] - p[1], p[2] - p[1]
        assert got[f] == pytest.approx(math.acos(u @ v / np.linalg.norm(u) / np.linalg.norm(v)))
    assert set(by_frame(files.files_angle(spark, src, 10**6, 10**6, 10**6), "angle").values()) == {None}


def test_rmsd_over_residues_and_absent_names(spark, made):
    src, atoms, positions = made
    chosen = [k for k in solute(atoms) if atoms["res_id"][k] <= 3]
    got = by_frame(files.files_rmsd_residues(spark, src, n=3), "rmsd")
    for f, p in enumerate(positions[1:], start=2):
        assert got[f] == pytest.approx(numpy_rmsd(positions[0][chosen], p[chosen]), abs=1e-5)
    assert got[1] == 0.0
    assert by_frame(files.files_rmsd_atoms(spark, src, atom_name="none"), "rmsd") == dict.fromkeys(range(1, 8))


def test_average_structure(spark, made):
    src, atoms, positions = made
    got = files.files_average_structure(spark, src).orderBy("atom_id").toPandas()
    keep = solute(atoms)
    assert got["atom_id"].tolist() == [int(k) + 1 for k in keep]
    assert np.allclose(got[["x", "y", "z"]], positions.mean(0)[keep])


def test_files_are_stitched_in_natural_order(spark, tmp_path):
    """Made-up files: a gap by an unreadable one, a cut one, copies, and names without numbers."""
    def body(n, mark):
        return netcdf.write_trajectory(np.full((n, 1, 3), float(mark)))

    rows = [
        (1, "d/r_md.100.nc", body(2, 1)), (2, "d/r_md.90.nc", b"broken"), (3, "d/r_md.9.nc", body(3, 3)[:-4]),
        (4, "d/r_md.9.nc", body(3, 4)), (5, "d/r_md.9.nc", body(3, 5)), (6, "d/r_md.0095.nc", body(4, 6)[:-4]),
        (7, "e/r_md.x.nc", body(1, 7)), (8, "plain.nc", body(1, 8)),
    ]
    table = spark.createDataFrame([(i, 1, n, bytearray(b)) for i, n, b in rows],
                                  "file_id bigint, topology_file_id bigint, file_name string, body binary")
    got = files.stitch_trajectory(spark, Uploads(None, table), str(tmp_path)).collect()
    assert sorted((r["directory"], r["run_name"], r["frame"], r["file_id"], r["x"]) for r in got) == [
        ("", "", 1, 8, 8.0),
        *[("d", "r", f, 4, 4.0) for f in (1, 2, 3)], *[("d", "r", f, 1, 1.0) for f in (18, 19)],
        ("e", "r", 1, 7, 7.0),
    ]
    assert {r["file_id"] for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == {2, 3, 6}
