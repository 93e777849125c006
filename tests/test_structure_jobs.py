"""Secondary structure, solvent exposure, states and principal motions against plain versions."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from mdspark.operators.secondary import ATOMS, label_residues, secondary_structure
from mdspark.operators.states import conformational_states, fit_distances
from mdspark.operators.surface import exposed_areas, solvent_exposure, sphere_points
from mdspark.plans import dynamics

from helpers import coords

AXES = ("x", "y", "z")


def plain_states(residues: list[tuple[int, int | None, dict]]) -> dict[int, str]:
    """Letters by residue number, straight from the definitions and over all pairs."""
    held = {r: (m, {n: np.array(p) for n, p in atoms.items()}) for r, m, atoms in residues}

    def bond(i, j):
        if i not in held or j not in held or "H" not in held[j][1]:
            return False
        a, b = held[i][1], held[j][1]
        inverse = [1 / np.linalg.norm(a[p] - b[q]) if (a[p] != b[q]).any() else math.inf for p, q in ("ON", "CH", "OH", "CN")]
        return 27.888 * (inverse[0] + inverse[1] - inverse[2] - inverse[3]) < -0.5

    def chain(i, before, after):
        around = range(i - before, i + after + 1)
        return all(k in held for k in around) and len({held[k][0] for k in around}) == 1

    bonds = {(i, j) for i in held for j in held if bond(i, j)}
    turn = {n: {k for k in held if (k, k + n) in bonds and chain(k, 0, n)} for n in (3, 4, 5)}
    bridges = {"parallel": set(), "antiparallel": set()}
    for i in held:
        for j in held:
            if abs(i - j) < 3 or not chain(i, 1, 1) or not chain(j, 1, 1):
                continue
            if {(i - 1, j), (j, i + 1)} <= bonds or {(j - 1, i), (i, j + 1)} <= bonds:
                bridges["parallel"].add((i, j))
            if {(i, j), (j, i)} <= bonds or {(i - 1, j + 1), (j - 1, i + 1)} <= bonds:
                bridges["antiparallel"].add((i, j))

    def helix(i, n):
        return any(k - 1 in turn[n] and k in turn[n] for k in range(i - n + 1, i + 1))

    def ladder(i):
        return any(
            (i + s, j + s * way) in found for found, way in ((bridges["parallel"], 1), (bridges["antiparallel"], -1))
            for a, j in found if a == i for s in (1, -1))

    def bend(i):
        if not chain(i, 2, 2):
            return False
        one, two = held[i][1]["CA"] - held[i - 2][1]["CA"], held[i + 2][1]["CA"] - held[i][1]["CA"]
        return one @ two / np.linalg.norm(one) / np.linalg.norm(two) < math.cos(math.radians(70))

    def state(i):
        if helix(i, 4):
            return "H"
        if ladder(i):
            return "E"
        if any(i == a for found in bridges.values() for a, _ in found):
            return "B"
        if helix(i, 3):
            return "G"
        if helix(i, 5):
            return "I"
        if any(k in turn[n] for n in (3, 4, 5) for k in range(i - n + 1, i)):
            return "T"
        return "S" if bend(i) else "-"

    return {i: state(i) for i in held}


def wide(residues) -> pd.DataFrame:
    rows = [
        {"run_id": 1, "frame": 1, "res_id": r, "mol_id": m, **{f"{n}_{a}": atoms[n][k] if n in atoms else None for n in ATOMS for k, a in enumerate(AXES)}}
        for r, m, atoms in residues
    ]
    return pd.DataFrame(rows)


def test_letters_equal_the_definitions_on_crowded_chains():
    # Residues are packed so closely that every kind of bond pattern turns up.
    draws, seen = np.random.default_rng(3), Counter()
    for _ in range(60):
        residues, number = [], 0
        for k in range(36):
            number += 1 + (draws.random() < 0.03)
            n, ca, c = (draws.uniform(0, 9, 3) for _ in range(3))
            atoms = {"N": n, "CA": ca, "C": c, "O": c + 1.23 * _unit(draws), "H": n + 1.01 * _unit(draws)}
            if draws.random() < 0.1:
                del atoms["H"]
            residues.append((number, None if k < 12 else 1 + k // 30, atoms))
        found = label_residues(wide(residues))
        assert dict(zip(found["res_id"], found["state"])) == plain_states(residues)
        seen.update(found["state"])
    assert set(seen) == set("HEBGITS-")


def _unit(draws):
    v = draws.normal(size=3)
    return v / np.linalg.norm(v)


def _next_atom(a, b, c, length, angle, torsion):
    """The atom bonded to ``c`` at the given length, angle and torsion."""
    angle, torsion = math.radians(angle), math.radians(torsion)
    u = (c - b) / np.linalg.norm(c - b)
    n = np.cross(b - a, u)
    n /= np.linalg.norm(n)
    return c + length * (-math.cos(angle) * u + math.sin(angle) * (math.cos(torsion) * np.cross(n, u) + math.sin(torsion) * n))


def made_up_chain(phi: float, psi: float, size: int):
    """A peptide chain with the same two torsions at every residue."""
    chain = [np.array([0.0, 0, 0]), np.array([1.46, 0, 0]), np.array([2.0, 1.42, 0])]
    while len(chain) < 3 * size:
        for length, angle, torsion in ((1.33, 116, psi), (1.46, 122, 180), (1.52, 111, phi)):
            chain.append(_next_atom(*chain[-3:], length, angle, torsion))
    residues = []
    for k in range(size - 1):
        n, ca, c, following = chain[3 * k : 3 * k + 4]
        atoms = {"N": n, "CA": ca, "C": c, "O": _next_atom(n, ca, c, 1.23, 120, psi + 180)}
        if k:
            before = chain[3 * k - 1]
            away = (n - before) / np.linalg.norm(n - before) + (n - ca) / np.linalg.norm(n - ca)
            atoms["H"] = n + 1.01 * away / np.linalg.norm(away)
        residues.append((k + 1, 1, atoms))
    return residues


def test_a_helix_is_a_helix_and_a_stretched_chain_is_not(spark):
    rows = []
    for run, (phi, psi) in enumerate([(-57, -47), (-120, 130)], 1):
        for r, m, atoms in made_up_chain(phi, psi, 16):
            rows += [(run, 1, 10 * r + i, f"{n} ", "ALA", r, m, *map(float, p)) for i, (n, p) in enumerate(atoms.items())]
    table = spark.createDataFrame(rows, "run_id long, frame int, atom_id int, atom_name string, res_name string, res_id int, mol_id int, x double, y double, z double")
    states = {run: "".join(r["state"] for r in secondary_structure(table).filter(f"run_id = {run}").orderBy("res_id").collect()) for run in (1, 2)}
    assert states[1][1:14] == "H" * 13 and "H" not in states[2]


def test_letters_equal_the_definitions_on_tables(spark, medium):
    found = dynamics.secondary_structure(spark, medium).toPandas()
    backbone = dynamics._rows(spark, medium, dynamics._complete_frames(spark, medium)).filter("trim(res_name) <> 'WAT'").toPandas()
    backbone["atom_name"] = backbone["atom_name"].str.strip()
    want = {}
    for (run, frame), rows in backbone[backbone["atom_name"].isin(ATOMS)].groupby(["run_id", "frame"]):
        residues = []
        for number, own in rows.groupby("res_id"):
            atoms = {r.atom_name: (r.x, r.y, r.z) for r in own.sort_values("atom_id", ascending=False).itertuples()}
            if {"N", "CA", "C", "O"} <= atoms.keys():
                molecule = own["mol_id"].iloc[0]
                residues.append((number, None if pd.isna(molecule) else molecule, atoms))
        want |= {(run, frame, i): s for i, s in plain_states(residues).items()}
    assert want and {(r.run_id, r.frame, r.res_id): r.state for r in found.itertuples()} == want


def test_exposed_areas(spark):
    points = sphere_points(600)
    assert exposed_areas(np.zeros((1, 3)), np.array([3.1]), points)[0] == pytest.approx(120.76, abs=0.01)
    for apart in (0.5, 2.0, 4.0, 6.5):
        # A sphere loses a cap of height r - h, where h is the distance to the common plane.
        r, s = 3.1, 2.6
        h = (apart**2 + r**2 - s**2) / (2 * apart) if apart < r + s else r
        cap = 2 * np.pi * r * (r - min(h, r))
        area = exposed_areas(np.array([[0, 0, 0], [apart, 0, 0]]), np.array([r, s]), points)
        assert area[0] == pytest.approx(4 * np.pi * r**2 - cap, abs=1.5)
    # One residue of two atoms, one hidden at the centre of a cage of carbons.
    cage = [(1, "C", 1, *(1.0 * p)) for p in sphere_points(60)] + [(2, "H", 2, 0.0, 0.0, 0.0)]
    table = spark.createDataFrame([(1, 1, r, n, *map(float, p)) for r, n, _, *p in cage], "run_id long, frame int, res_id int, atom_name string, x double, y double, z double")
    areas = {r["res_id"]: r["area"] for r in solvent_exposure(table).collect()}
    assert areas[2] == 0 and areas[1] == pytest.approx(4 * np.pi * 4.1**2, rel=0.03)


def test_exposure_on_tables_is_within_the_stated_error(spark, small):
    rows = dynamics._rows(spark, small, dynamics._complete_frames(spark, small), dynamics._solute_atoms(spark.read.parquet(f"{small}/atoms.parquet")))
    fine = solvent_exposure(rows, points=20_000).toPandas().set_index(["run_id", "frame", "res_id"])["area"]
    found = dynamics.solvent_exposure(spark, small).toPandas().set_index(["run_id", "frame", "res_id"])["area"]
    assert len(found) == len(fine) > 0
    assert ((found - fine).abs() <= np.maximum(1.5, 0.015 * fine)).all()


def plain_leaders(points: np.ndarray, cutoff: float):
    founders = []
    for i in range(len(points)):
        if not founders or fit_distances(points[i : i + 1], points[founders]).min() > cutoff:
            founders.append(i)
    distance = fit_distances(points, points[founders])
    return founders, distance.argmin(axis=1) + 1, distance.min(axis=1)


def test_states_on_tables_equal_the_loop(spark, medium, tmp_path):
    found = dynamics.conformational_states(spark, medium, out_dir=str(tmp_path)).toPandas()
    rows = dynamics._rows(spark, medium, dynamics._complete_frames(spark, medium)).filter("trim(atom_name) in ('CA', \"C4'\")").toPandas()
    systems = spark.read.parquet(f"{medium}/runs.parquet").toPandas().drop_duplicates("run_id").set_index("run_id")["system_id"]
    rows["system_id"] = rows["run_id"].map(systems)
    checked = 0
    for system, own in rows.sort_values(["run_id", "frame", "atom_id"]).groupby("system_id"):
        keys = own[["run_id", "frame"]].drop_duplicates()
        _, state, distance = plain_leaders(own[list(AXES)].to_numpy().reshape(len(keys), -1, 3), 0.5)
        got = found[found["system_id"] == system].sort_values(["run_id", "frame"])
        assert got["state"].tolist() == state.tolist() and np.allclose(got["rmsd"], distance, atol=1e-5)
        checked += len(got)
    assert checked == len(found) > 0
    visits = spark.read.parquet(f"{tmp_path}/visits").toPandas()
    assert visits["n_frames"].sum() == len(found)


def test_principal_motions_on_tables(spark, medium, tmp_path):
    found = dynamics.principal_motions(spark, medium, out_dir=str(tmp_path)).toPandas()
    assert len(found) and (found.groupby("run_id")["share"].sum() <= 1 + 1e-6).all()
    along = spark.read.parquet(f"{tmp_path}/projections").toPandas()
    spread = along.groupby(["run_id", "component"])["projection"].apply(lambda p: (p**2).mean()).reset_index()
    both = found.merge(spread, on=["run_id", "component"])
    assert len(both) == len(found) and np.allclose(both["variance"], both["projection"], atol=1e-6)


def test_areas_equal_all_spheres_over_all_points_without_holding_them():
    draws = np.random.default_rng(8)
    xyz, radius = draws.uniform(0, 14, (300, 3)), draws.choice([2.6, 2.95, 3.1], 300)
    points = sphere_points(1000)
    want = []
    for i in range(300):
        places = xyz[i] + radius[i] * points
        covered = [((places - xyz[j]) ** 2).sum(axis=1) < radius[j] ** 2 for j in range(300) if j != i]
        want.append((1 - np.any(covered, axis=0).mean()) * 4 * np.pi * radius[i] ** 2)
    tracemalloc.start()
    found = exposed_areas(xyz, radius, points)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == pytest.approx(want, abs=0.3) and peak < 20e6
