"""Grid pair search against brute force, and the bond limits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mdspark.operators import hbonds


def _points(spark, pts, frame_of_point=None):
    rows = [(1, int(frame_of_point[i]) if frame_of_point is not None else 1, i + 1, *map(float, p))
            for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "run_id bigint, frame int, atom_id int, x double, y double, z double")


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_grid_pairs_equal_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    pts = rng.uniform(-9, 9, size=(150, 3))
    frames = rng.integers(1, 3, size=150)
    lo, hi = 1.0, 3.5
    df = _points(spark, pts, frames).select("run_id", "frame", "atom_id", "x", "y", "z")
    labelled = df.withColumn("atom_name", F.when(F.col("atom_id") % 2 == 0, "O").otherwise("N")).withColumn(
        "res_name", F.lit("ALA")).withColumn("res_id", F.lit(1))
    got = {(r["a_id"], r["b_id"]) for r in hbonds.pairs_within(labelled, "@O", "@N", lo, hi).collect()}
    want = set()
    for i in range(150):
        for j in range(150):
            if (i + 1) % 2 == 0 and (j + 1) % 2 == 1 and frames[i] == frames[j]:
                d = np.linalg.norm(pts[i] - pts[j])
                if lo <= d <= hi:
                    want.add((i + 1, j + 1))
    assert got == want


def test_pair_at_exactly_the_cut_off_is_found(spark):
    pts = [(0.0, 0.0, 0.0), (3.5, 0.0, 0.0), (-3.5, 0.0, 0.0), (0.0, 0.0, 3.5000001)]
    labelled = _points(spark, pts).withColumn(
        "atom_name", F.when(F.col("atom_id") == 1, "O").otherwise("N")).withColumn(
        "res_name", F.lit("ALA")).withColumn("res_id", F.lit(1))
    got = {r["b_id"] for r in hbonds.pairs_within(labelled, "@O", "@N", 0.0, 3.5).collect()}
    assert got == {2, 3}


def _bond_rows(spark, acceptor):
    # made-up three-atom system: donor N, its hydrogen, one acceptor O
    atoms = [(1, "N", "ALA", 1, (0.0, 0.0, 0.0)), (2, "H", "ALA", 1, (1.0, 0.0, 0.0)), (3, "O", "SER", 2, acceptor)]
    rows = spark.createDataFrame(
        [(7, 9, 1, a, n, r, ri, *map(float, p)) for a, n, r, ri, p in atoms],
        "run_id bigint, system_id bigint, frame int, atom_id int, atom_name string, res_name string, res_id int, "
        "x double, y double, z double",
    )
    donors = spark.createDataFrame([(9, 2, 1)], "system_id bigint, h_id int, donor_id int")
    topology = rows.select("system_id", "atom_id", "atom_name", "res_name", "res_id")
    return hbonds.hydrogen_bonds(rows, donors, topology).collect()


def test_bond_at_the_limit_is_kept(spark):
    got = _bond_rows(spark, (3.5, 0.0, 0.0))
    assert len(got) == 1
    assert got[0]["distance"] == pytest.approx(3.5)
    assert got[0]["angle"] == pytest.approx(180.0)
    assert got[0]["label"] == "SER_2@O-ALA_1@N"


def test_bond_too_far_or_too_bent_is_dropped(spark):
    assert _bond_rows(spark, (3.625, 0.0, 0.0)) == []
    assert _bond_rows(spark, (1.0, 2.0, 0.0)) == []


def test_bonds_of_crowded_frames_equal_all_triples(spark):
    draws = np.random.default_rng(5)
    # Made-up frames of 40 O-H groups, each a residue; every row is delivered twice.
    oxygen = draws.uniform(-6, 6, (2, 40, 3))
    way = draws.normal(size=(2, 40, 3))
    hydrogen = oxygen + way / np.linalg.norm(way, axis=2, keepdims=True)
    rows, want = [], {}
    for f in range(2):
        for i in range(40):
            rows += 2 * [(7, 9, f, 2 * i + 1, *map(float, oxygen[f, i])), (7, 9, f, 2 * i + 2, *map(float, hydrogen[f, i]))]
            for j in range(40):
                a, b = oxygen[f, i] - hydrogen[f, i], oxygen[f, j] - hydrogen[f, i]
                distance, cosine = np.linalg.norm(oxygen[f, i] - oxygen[f, j]), a @ b / np.linalg.norm(a) / np.linalg.norm(b)
                if 1.5 <= distance <= 3.5 and cosine <= -0.5:
                    want[f, 2 * j + 1, 2 * i + 1, 2 * i + 2] = (distance, np.degrees(np.arccos(max(cosine, -1.0))))
    rows = spark.createDataFrame(rows, "run_id long, system_id long, frame int, atom_id int, x double, y double, z double")
    topology = spark.createDataFrame(
        [(9, 2 * i + k, name, "SER", i + 1) for i in range(40) for k, name in ((1, "OG"), (2, "HG"))],
        "system_id long, atom_id int, atom_name string, res_name string, res_id int")
    donors = spark.createDataFrame([(9, 2 * i + 2, 2 * i + 1) for i in range(40)], "system_id long, h_id int, donor_id int")
    found = {(r["frame"], r["acceptor_id"], r["donor_id"], r["h_id"]): (r["distance"], r["angle"])
             for r in hbonds.hydrogen_bonds(rows, donors, topology).collect()}
    assert len(want) > 20 and found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_donor_rules(spark):
    # the example topology of the fixtures: look-back rules and the 5' hydroxyl
    names = [("N", "SER", 1), ("H1", "SER", 1), ("H2", "SER", 1), ("H3", "SER", 1), ("CA", "SER", 1),
             ("CB", "SER", 1), ("OG", "SER", 1), ("HG", "SER", 1), ("C", "SER", 1), ("O", "SER", 1),
             ("N", "PRO", 2), ("CD", "PRO", 2), ("CA", "PRO", 2), ("C", "PRO", 2), ("O", "PRO", 2),
             ("N", "ARG", 3), ("H", "ARG", 3), ("CA", "ARG", 3), ("CZ", "ARG", 3), ("NH1", "ARG", 3),
             ("HH11", "ARG", 3), ("HH12", "ARG", 3), ("C", "ARG", 3), ("O", "ARG", 3),
             ("N", "HID", 4), ("H", "HID", 4), ("CA", "HID", 4), ("NE2", "HID", 4), ("CD2", "HID", 4),
             ("HD2", "HID", 4), ("C", "HID", 4), ("O", "HID", 4), ("OXT", "HID", 4),
             ("HO5'", "U5", 5), ("O5'", "U5", 5), ("C5'", "U5", 5), ("N3", "U5", 5), ("H3", "U5", 5),
             ("C4", "U5", 5), ("O4", "U5", 5), ("Na+", "Na+", 6),
             ("O", "WAT", 7), ("H1", "WAT", 7), ("H2", "WAT", 7)]
    atoms = spark.createDataFrame(
        [(1, i + 1, n, r, ri, None, None) for i, (n, r, ri) in enumerate(names)],
        "system_id bigint, atom_id int, atom_name string, res_name string, res_id int, mol_id int, mass double",
    )
    pairs = sorted((r["h_id"], r["donor_id"]) for r in hbonds.all_donors(atoms).collect())
    assert pairs == sorted([(2, 1), (8, 7), (17, 16), (21, 20), (26, 25), (34, 33), (38, 37),
                            (3, 1), (22, 20), (30, 28), (4, 1), (34, 35)])


def test_short_names_hide_the_digit_of_a_hydrogen(spark):
    # Made-up atoms: only the full name says that the nitrogen stands two places before.
    rows = [(1, 1, "NH1", "ARG", 1), (1, 2, "HH11", "ARG", 1), (1, 3, "HH12", "ARG", 1)]
    atoms = spark.createDataFrame(rows, "system_id long, atom_id int, atom_name string, res_name string, res_id int")
    found = [sorted((r["h_id"], r["donor_id"]) for r in hbonds.all_donors(atoms, width).collect()) for width in (4, 3)]
    assert found == [[(2, 1), (3, 1)], [(2, 1)]]
