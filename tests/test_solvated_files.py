"""Jobs over uploaded files of a system in water, against NumPy on the same frames.

The topology is one of the small tables; its trajectory files are made up for
the test from random positions, some of them beyond the box.
"""

from __future__ import annotations

import glob
import math
import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from mdspark.plans import files
from mdspark.sources import netcdf
from mdspark.sources import topology as topo

AXES = ["x", "y", "z"]


@pytest.fixture(scope="module")
def wet(spark, small):
    """(uploads, atoms, box edges, positions by frame) with a copy, a cut file and one that doesn't fit."""
    topologies = spark.read.parquet(f"{small}/topology_files.parquet")
    valid = topo.valid_files(topologies)
    boxed = topo.topology_box(valid).join(valid.select("file_id", "n_atoms"), "file_id").orderBy("n_atoms", "file_id").first()
    one = topologies.filter(F.col("file_id") == boxed["file_id"])
    atoms = topo.ingest_topology(one).orderBy("atom_id").toPandas()
    assert (atoms["res_name"].str.strip() == "WAT").any()
    edges = np.array([boxed[f"box_{a}"] for a in AXES])
    draws = np.random.default_rng(9)
    positions = draws.uniform(-0.8, 1.8, (5, len(atoms), 3)) * edges
    positions[0, 0] = np.nan
    positions = positions.astype("f4")
    time = np.arange(5) * 0.7 + 0.1
    a, b = netcdf.write_trajectory(positions[:3], time[:3]), netcdf.write_trajectory(positions[3:], time[3:], version=2)
    own = boxed["file_id"]
    rows = [(4, own, "a/r_md.0.nc", a), (2, own, "a/r_md.0.nc", a), (3, own, "a/r_md.3.nc", b), (5, own, "a/r_md.9.nc", a[:-8]),
            (6, own, "a/r_md.20.nc", netcdf.write_trajectory(np.zeros((1, 3, 3)))), (7, None, "a/s_md.0.nc", a)]
    table = spark.createDataFrame([(i, t, n, bytearray(body)) for i, t, n, body in rows],
                                  "file_id bigint, topology_file_id bigint, file_name string, body binary")
    table = table.withColumn("modified_at", F.current_timestamp())
    return SimpleNamespace(topology_files=one, trajectory_files=table), atoms, edges, positions, time


def test_dry_files_hold_the_same_frames_without_water(spark, wet, tmp_path):
    src, atoms, _, positions, time = wet
    rows = {r["file_name"]: r for r in files.export_dry_trajectory(spark, src, str(tmp_path), time_byte_order="big").collect()}
    dry = np.flatnonzero(atoms["res_name"].str.strip() != "WAT")
    assert rows.keys() == {"a/r_md.0.nc", "a/r_md.3.nc"}
    for name, first, last in (("a/r_md.0.nc", 0, 3), ("a/r_md.3.nc", 3, 5)):
        xyz, at = netcdf.stored_coordinates(bytes(rows[name]["body"]), "big")
        assert xyz.astype("f4").tobytes() == positions[first:last, dry].tobytes()
        assert np.array_equal(at.astype("f4"), time[first:last].astype("f4"))
        assert (rows[name]["n_frames"], rows[name]["n_atoms"]) == (last - first, len(dry))
    assert [bytes(rows[n]["body"])[3] for n in sorted(rows)] == [1, 2]
    for r in spark.read.parquet(f"{tmp_path}/written").collect():
        with open(r["path"], "rb") as fh:
            assert fh.read() == bytes(rows[r["file_name"]]["body"])
    table = spark.read.parquet(f"{tmp_path}/atoms").orderBy("atom_id").toPandas()
    assert table["atom_id"].tolist() == list(range(1, len(dry) + 1)) and table["old_atom_id"].tolist() == [int(k) + 1 for k in dry]
    assert table["atom_name"].tolist() == atoms["atom_name"].iloc[dry].tolist()


def test_files_without_water_keep_every_atom(spark, wet):
    src, atoms, _, positions, _ = wet
    dry = src.topology_files.withColumn("body", F.replace("body", F.lit("WAT "), F.lit("SOL ")))
    for row in files.export_dry_trajectory(spark, SimpleNamespace(topology_files=dry, trajectory_files=src.trajectory_files)).collect():
        assert row["n_atoms"] == len(atoms)


def folded(xyz: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Positions beyond the box are mirrored and cut to it, axis by axis."""
    whole = np.trunc(edge)
    out = np.where((xyz > 0) & (xyz < edge), xyz, np.where(xyz > edge, np.fmod(xyz, whole), np.where(xyz > -edge, -xyz, np.fmod(-xyz, whole))))
    return np.where((xyz == 0) | (xyz == edge), 0.0, out)


def imaged(atoms, edges, positions):
    anchor = positions[:, (atoms["mol_id"] == 1).to_numpy()].astype(float).mean(axis=1, keepdims=True)
    return folded(positions.astype(float) + np.trunc(edges / 2) - np.trunc(anchor), edges)


def test_pdb_of_every_frame_holds_the_imaged_atoms(spark, wet, tmp_path):
    src, atoms, edges, positions, _ = wet
    lines = files.files_auto_image_pdb(spark, src, str(tmp_path)).filter("line like 'ATOM%'").orderBy("frame", "line_no").toPandas()
    want = imaged(atoms, edges, positions)
    for f in range(1, 5):
        own = lines[lines["frame"] == f + 1]["line"]
        assert len(own) == len(atoms)
        assert np.allclose([[float(v) for v in line.split()[-3:]] for line in own], want[f], atol=6e-4)
    assert {os.path.basename(p) for p in glob.glob(f"{tmp_path}/*/*/*/*.pdb")} == {f"part-{f:07d}.pdb" for f in range(1, 6)}


def test_imaged_extent(spark, wet):
    src, atoms, edges, positions, _ = wet
    clean = src.trajectory_files.filter("file_name = 'a/r_md.3.nc'")
    got = files.files_imaged_extent(spark, SimpleNamespace(topology_files=src.topology_files, trajectory_files=clean)).orderBy("atom_id").toPandas()
    dry = np.flatnonzero(atoms["res_name"].str.strip() != "WAT")
    want = imaged(atoms, edges, positions[3:])[:, dry]
    assert got["atom_id"].tolist() == [int(k) + 1 for k in dry]
    assert np.allclose(got[[f"max_{a}" for a in AXES]], want.max(axis=0)) and np.allclose(got[[f"min_{a}" for a in AXES]], want.min(axis=0))


def test_imaged_extent_with_a_shared_anchor(spark, wet):
    src, atoms, edges, positions, _ = wet
    clean = src.trajectory_files.filter("file_name = 'a/r_md.3.nc'")
    got = files.files_imaged_extent(spark, SimpleNamespace(topology_files=src.topology_files, trajectory_files=clean), frames_per_group=10)
    dry = np.flatnonzero(atoms["res_name"].str.strip() != "WAT")
    anchor = positions[3:, (atoms["mol_id"] == 1).to_numpy()].astype(float).mean(axis=(0, 1))
    want = folded(positions[3:].astype(float) + np.trunc(edges / 2) - np.trunc(anchor), edges)[:, dry]
    assert np.allclose(got.orderBy("atom_id").toPandas()[[f"max_{a}" for a in AXES]], want.max(axis=0))


def test_energies_between_residues(spark, wet, tmp_path):
    src, atoms, _, positions, _ = wet
    found = {(r["res_a"], r["res_b"]): r for r in files.residue_energies(spark, src, str(tmp_path)).collect()}
    body = src.topology_files.first()["body"].replace("\r", "").partition("%FLAG CHARGE")[2].partition("%FLAG")[0]
    text = "".join(line.ljust(80)[:80] for line in body.split("\n")[1:] if not line.startswith("%"))
    charge = np.array([float(text[i : i + 16]) for i in range(0, len(text), 16) if text[i : i + 16].strip()])
    dry, residue, molecule = np.flatnonzero(atoms["res_name"].str.strip() != "WAT"), atoms["res_id"].to_numpy(), atoms["mol_id"].to_numpy()
    want = {}
    for a in np.unique(residue[dry]):
        for b in np.unique(residue[dry]):
            i, j = np.flatnonzero(residue == a), np.flatnonzero(residue == b)
            if a < b and not (b == a + 1 and molecule[i[0]] == molecule[j[0]]):
                far = np.linalg.norm(positions[1:, i, None].astype(float) - positions[1:, None, j], axis=3)
                want[a, b] = (charge[i][:, None] * charge[j] / far).sum(axis=(1, 2))
    assert found.keys() == want.keys() and want
    for pair, energy in want.items():
        r = found[pair]
        assert r["n_frames"] == 4 and r["energy"] == pytest.approx(energy.mean()) and r["spread"] == pytest.approx(energy.std())
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 0


def torsion(a, b, c, d) -> float:
    """Signed angle between the planes a-b-c and b-c-d, in degrees."""
    u, v, w = b - a, c - b, d - c
    return math.degrees(math.atan2(np.linalg.norm(v) * u @ np.cross(v, w), np.cross(u, v) @ np.cross(v, w)))


def test_backbone_torsions(spark, wet):
    src, atoms, _, positions, _ = wet
    got = {(r["frame"], r["res_id"]): (r["phi"], r["psi"], r["omega"]) for r in files.files_dihedrals(spark, src).collect()}
    place = {(r, n.strip()): k for k, (r, n, water) in enumerate(zip(atoms["res_id"], atoms["atom_name"], atoms["res_name"])) if water.strip() != "WAT"}
    checked = 0
    for (frame, r), found in got.items():
        corners = [[(r - 1, "C"), (r, "N"), (r, "CA"), (r, "C")], [(r, "N"), (r, "CA"), (r, "C"), (r + 1, "N")], [(r - 1, "CA"), (r - 1, "C"), (r, "N"), (r, "CA")]]
        for value, four in zip(found, corners):
            if not all(c in place for c in four):
                assert value is None
            elif frame > 1:
                assert value == pytest.approx(torsion(*(positions[frame - 1, place[c]].astype(float) for c in four)), abs=1e-6)
                checked += 1
    assert len({f for f, _ in got}) == 5 and checked
