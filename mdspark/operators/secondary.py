"""Secondary structure from backbone hydrogen bonds (Kabsch and Sander, 1983).

A residue's C=O accepts a bond from another one's N-H where the electrostatic
energy of the two groups is below -0.5 kcal/mol.  Bonds between residues a
few places apart form turns, and successive turns a helix; bonds that tie two
stretches of the chain together form bridges, and successive bridges a sheet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdspark.functions.neighbours import near_pairs

ATOMS = ("N", "CA", "C", "O", "H")
AXES = ("x", "y", "z")
# Partial charges of the two groups times the unit factor, and the limit, in kcal/mol.
COUPLING = 27.888
BOND_ENERGY = -0.5
BEND_DEGREES = 70.0
HELICES = {4: "H", 3: "G", 5: "I"}


def residue_backbones(rows: DataFrame) -> DataFrame:
    """One row per ``(run_id, frame, res_id)`` with the positions of its backbone.

    ``rows`` are labelled rows, one per atom.  Of atoms that share a name the
    lowest-numbered counts.  Residues without N, CA, C or O give no row; H may
    be missing.
    """
    name = F.trim("atom_name")
    place = [F.min_by(a, F.when(name == n, F.col("atom_id"))).alias(f"{n}_{a}") for n in ATOMS for a in AXES]
    wide = rows.filter(name.isin(*ATOMS)).groupBy("run_id", "frame", "res_id").agg(F.min("mol_id").alias("mol_id"), *place)
    return wide.dropna(subset=[f"{n}_x" for n in ATOMS[:4]])


def backbone_bonds(n: np.ndarray, c: np.ndarray, o: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(i, j)`` where the C=O of residue i accepts a bond from the N-H of j.

    Positions are ``(residues, 3)``; ``h`` is NaN for residues without one.
    The energy of two short dipoles falls with the cube of their distance,
    which bounds how far apart a bond can be.
    """
    donors = np.flatnonzero(np.isfinite(h).all(axis=1))
    if not len(donors):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    long_h = np.linalg.norm(n - h, axis=1)[donors].max()
    long_o = np.linalg.norm(c - o, axis=1).max()
    reach = long_h + long_o + np.cbrt(2 * long_h * long_o * COUPLING / -BOND_ENERGY)
    found = []
    for i, j in near_pairs(o, n[donors], max(reach, 1e-3)):
        j = donors[j]
        with np.errstate(divide="ignore", invalid="ignore"):
            far = [1 / np.linalg.norm(p[i] - q[j], axis=1) for p, q in ((o, n), (c, h), (o, h), (c, n))]
            held = COUPLING * (far[0] + far[1] - far[2] - far[3]) < BOND_ENERGY
        found.append((i[held], j[held]))
    return tuple(np.concatenate(side) for side in zip(*found))


class _Links:
    """Ordered pairs of residues that answer whether any given pair is among them."""

    def __init__(self, i: np.ndarray, j: np.ndarray, size: int) -> None:
        self.size = size
        self.keys = np.unique(i * size + j)
        self.i, self.j = self.keys // size, self.keys % size

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        inside = (i >= 0) & (j >= 0) & (i < self.size) & (j < self.size)
        return inside & np.isin(i * self.size + j, self.keys)


def label_residues(frame: pd.DataFrame) -> pd.DataFrame:
    """State of every residue of one frame, from its rows of ``residue_backbones``."""
    frame = frame.sort_values("res_id", ignore_index=True)
    n, ca, c, o, h = (frame[[f"{name}_{a}" for a in AXES]].to_numpy(dtype=float) for name in ATOMS)
    number, molecule = frame["res_id"].to_numpy(), frame["mol_id"].fillna(-1).to_numpy()
    size, at = len(frame), np.arange(len(frame))
    # Residues of one chain have successive numbers and one molecule.
    chain = np.cumsum(np.r_[0, (np.diff(number) != 1) | (np.diff(molecule) != 0)])

    def joined(i: np.ndarray, before: int, after: int) -> np.ndarray:
        """Whether the chain goes on from ``before`` places before to ``after`` places after."""
        inside = (i - before >= 0) & (i + after < size)
        return inside & (chain[np.clip(i - before, 0, size - 1)] == chain[np.clip(i + after, 0, size - 1)])

    bond = _Links(*backbone_bonds(n, c, o, h), size)
    state = np.full(size, "-", dtype=object)

    middle = at[joined(at, 2, 2)]
    one, two = ca[middle] - ca[middle - 2], ca[middle + 2] - ca[middle]
    cosine = (one * two).sum(axis=1) / np.maximum(np.linalg.norm(one, axis=1) * np.linalg.norm(two, axis=1), 1e-12)
    state[middle[cosine < np.cos(np.radians(BEND_DEGREES))]] = "S"

    turns = {k: bond(at, at + k) & joined(at, 0, k) for k in HELICES}
    for k, turn in turns.items():
        for step in range(1, k):
            state[at[turn] + step] = "T"

    def helix(k: int) -> None:
        begins = at[1:][turns[k][1:] & turns[k][:-1]]
        for step in range(k):
            state[begins + step] = HELICES[k]

    helix(5)
    helix(3)
    i, j = bond.i, bond.j
    parallel = bond(j, i + 2)
    straight, crossed = bond(j, i), bond(j - 2, i + 2)
    bridges = []
    for a, b in (
        (i[parallel] + 1, j[parallel]),
        (np.r_[i[straight], i[crossed] + 1], np.r_[j[straight], j[crossed] - 1]),
    ):
        apart = joined(a, 1, 1) & joined(b, 1, 1)
        a, b = a[apart], b[apart]
        apart = np.abs(number[a] - number[b]) >= 3
        bridges.append(_Links(np.r_[a[apart], b[apart]], np.r_[b[apart], a[apart]], size))
    for bridge in bridges:
        state[bridge.i] = "B"
    for bridge, way in zip(bridges, (1, -1)):
        ladder = bridge(bridge.i + 1, bridge.j + way) | bridge(bridge.i - 1, bridge.j - way)
        state[bridge.i[ladder]] = "E"
    helix(4)
    return pd.DataFrame({"run_id": frame["run_id"], "frame": frame["frame"], "res_id": number, "state": state})


def secondary_structure(rows: DataFrame) -> DataFrame:
    """``(run_id, frame, res_id, state)`` for every residue with a full backbone.

    ``rows`` are deduplicated labelled rows of the solute.  States, the first
    that holds: ``H`` (helix of 4-turns), ``E`` (ladder of bridges), ``B``
    (lone bridge), ``G`` and ``I`` (helices of 3- and 5-turns), ``T`` (turn),
    ``S`` (bend), ``-``.  A task holds the backbone of one frame at a time.
    """
    return residue_backbones(rows).groupBy("run_id", "frame").applyInPandas(
        label_residues, "run_id bigint, frame int, res_id int, state string"
    )
