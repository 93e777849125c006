"""Water bridges, state kinetics and bond relaxation against plain versions on made-up input."""

from __future__ import annotations

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from mdspark.operators.bridges import residue_links, water_bridges, water_donors
from mdspark.operators.hbonds import hydrogen_bonds
from mdspark.operators.kinetics import connected_sets, reversible_chain, state_changes, state_kinetics
from mdspark.operators.relaxation import bond_directions, relaxation


def plain_bridges(edges: set, waters: set, most: int) -> dict:
    """Shortest series of waters between every two other residues, by trying all series."""
    joined = edges | {(b, a) for a, b in edges}
    others = {r for edge in edges for r in edge} - waters
    found = {}
    for length in range(1, most + 1):
        for series in permutations(sorted(waters), length):
            if all(step in joined for step in zip(series, series[1:])):
                for a in others:
                    for b in others:
                        if a < b and (a, series[0]) in joined and (series[-1], b) in joined and found.get((a, b), (length,))[0] == length:
                            found[a, b] = (length, found.get((a, b), (length, 0))[1] + 1)
    return found


def test_bridges_equal_a_search_over_all_series(spark):
    draws, rows, want = np.random.default_rng(2), [], {}
    waters = set(range(10, 17))
    for frame in range(1, 9):
        edges = {tuple(map(int, draws.choice([1, 2, 3, 4, *waters], 2, replace=False))) for _ in range(14)}
        rows += [(1, frame, a, b, a in waters, b in waters) for a, b in edges | {(b, a) for a, b in edges}]
        want |= {(frame, *pair): value for pair, value in plain_bridges(edges, waters, 3).items()}
    links = spark.createDataFrame(sorted(set(rows)), "run_id long, frame int, here int, there int, here_water boolean, there_water boolean")
    found = {(r["frame"], r["res_a"], r["res_b"]): (r["n_waters"], r["n_bridges"]) for r in water_bridges(links).collect()}
    assert found == want and {n for n, _ in want.values()} == {1, 2, 3}
    fewer = {(r["frame"], r["res_a"], r["res_b"]): (r["n_waters"], r["n_bridges"]) for r in water_bridges(links, 1).collect()}
    assert fewer == {k: v for k, v in want.items() if v[0] == 1}


def test_a_water_between_two_residues_is_a_bridge(spark):
    # An oxygen on either side of a water whose two hydrogens point at them.
    atoms = [(1, 1, "O", "GLY", 1, 0.0), (1, 2, "C", "GLY", 1, -1.2), (1, 3, "O", "SER", 2, 5.8), (1, 4, "C", "SER", 2, 7.0),
             (1, 5, "O ", "WAT", 3, 2.9), (1, 6, "H1", "WAT", 3, 1.9), (1, 7, "H2", "WAT", 3, 3.9)]
    topology = spark.createDataFrame([a[:5] for a in atoms], "system_id long, atom_id int, atom_name string, res_name string, res_id int")
    rows = spark.createDataFrame([(7, 1, 1, a, x, 0.0, 0.0) for _, a, *_, x in atoms], "run_id long, system_id long, frame int, atom_id int, x double, y double, z double")
    donors = water_donors(topology)
    assert sorted((r["h_id"], r["donor_id"]) for r in donors.collect()) == [(6, 5), (7, 5)]
    labels = topology.selectExpr("7L as run_id", "atom_id", "res_id", "res_name = 'WAT' as water")
    links = residue_links(hydrogen_bonds(rows, donors, topology), labels)
    # Links run both ways, yet each frame's bonds are searched once, without lists of atoms per cell.
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapGroupsInPandas") == 1 and "collect_list" not in plan
    (bridge,) = water_bridges(links).collect()
    assert tuple(bridge) == (7, 1, 1, 2, 1, 1)


def test_known_rates_are_recovered(spark):
    # A made-up chain in detailed balance; a second system keeps to itself.
    flow = np.array([[30, 4, 1], [4, 20, 3], [1, 3, 10.0]])
    chance = flow / flow.sum(axis=1, keepdims=True)
    draws, state, rows = np.random.default_rng(8), 0, []
    for frame in range(1, 40_001):
        rows.append((5, 2.0, 1, frame, state + 1))
        state = int(draws.choice(3, p=chance[state]))
    rows += [(6, None, 2, frame, 1 + frame // 5) for frame in range(1, 10)]
    states = spark.createDataFrame(rows, "system_id long, dt_ps double, run_id long, frame int, state int")
    solved = state_kinetics(state_changes(states, (1, 3))).toPandas()
    own = solved[(solved["system_id"] == 5) & (solved["lag"] == 1)]
    changes = own[own["kind"] == "change"].pivot(index="one", columns="other", values="value").to_numpy()
    assert np.allclose(changes, chance, atol=0.02) and np.allclose(changes.sum(axis=1), 1)
    share = own[own["kind"] == "share"].sort_values("other")["value"].to_numpy()
    assert np.allclose(share, flow.sum(axis=1) / flow.sum(), atol=0.02) and np.allclose(share[:, None] * changes, (share[:, None] * changes).T, atol=1e-6)
    want = sorted(-1 / math.log(v) for v in np.linalg.eigvals(chance).real if 0 < v < 1 - 1e-9)
    assert np.allclose(sorted(own[own["kind"] == "time"]["value"]), want, rtol=0.1)
    # States that are left for good form no set with the next one.
    other = solved[(solved["system_id"] == 6) & (solved["lag"] == 1) & (solved["kind"] == "change")]
    assert {(r.one, r.other): (r.n_pairs, None if math.isnan(r.value) else r.value) for r in other.itertuples()} == {
        (1, 1): (3, 1.0), (1, 2): (1, None), (2, 1): (0, None), (2, 2): (4, 1.0)}


def test_two_states_keep_their_counted_shares():
    counts = np.array([[90.0, 10], [5, 20]])
    chance, share = reversible_chain(counts)
    assert np.allclose(chance, counts / counts.sum(axis=1, keepdims=True), atol=1e-6) and share.sum() == pytest.approx(1)
    chain = np.zeros((5, 5))
    chain[[0, 1, 2, 3], [1, 0, 3, 4]] = 1
    assert connected_sets(chain).tolist() == [0, 0, 2, 3, 4]


def test_relaxation_equals_all_pairs(spark):
    draws, rows, bonds = np.random.default_rng(4), [], {}
    frames = [f for f in range(3, 60) if f % 11]
    for res, names in ((1, ("N", "H ")), (2, ("C1'", "H1'")), (3, ("N", "CA"))):
        for f in frames:
            start, way = draws.normal(size=3), draws.normal(size=3) + (2, 0, 0)
            if res == 1 and f == 5:
                way = np.zeros(3)
            else:
                bonds.setdefault(res, {})[f] = way / np.linalg.norm(way)
            rows += [(1, res, f, 10 * res, names[0], *map(float, start)), (1, res, f, 10 * res + 1, names[1], *map(float, start + way))]
    table = spark.createDataFrame(rows, "run_id long, res_id int, frame int, atom_id int, atom_name string, x double, y double, z double")
    correlation, order = relaxation(bond_directions(table))
    found = {(r["res_id"], r["lag"]): (r["n_pairs"], r["correlation"]) for r in correlation.collect()}
    want = {}
    for res in (1, 2):
        for lag in {m * 2**k for m in range(16) for k in range(6)}:
            values = [(3 * (v @ bonds[res][f + lag]) ** 2 - 1) / 2 for f, v in bonds[res].items() if f + lag in bonds[res]]
            if values:
                want[res, lag] = (len(values), pytest.approx(np.mean(values), abs=1e-9))
    assert found == want and found[1, 0][1] == pytest.approx(1)
    for r in order.collect():
        own = np.stack(list(bonds[r["res_id"]].values()))
        assert r["order_parameter"] == pytest.approx(((3 * (own @ own.T) ** 2 - 1) / 2).mean())
    assert Counter(r["res_id"] for r in order.collect()) == {1: 1, 2: 1}
