"""Solvent-accessible surface: how much of each atom's sphere no other one covers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdspark.functions.neighbours import near_pairs

# Van der Waals radii by element, in Angstrom, and that of any other atom.
RADII = {"H": 1.2, "C": 1.7, "N": 1.55, "O": 1.52}
OTHER_RADIUS = 1.8
PROBE = 1.4
POINTS = 1000
_PAIRS = 1 << 16
# Spheres that are laid over all points of another one at once.
_SPHERES = 6


def sphere_points(n: int) -> np.ndarray:
    """``n`` points spread evenly over the unit sphere, on a spiral by the golden angle."""
    height = 1 - (2 * np.arange(n) + 1) / n
    angle = np.arange(n) * np.pi * (3 - np.sqrt(5))
    width = np.sqrt(1 - height**2)
    return np.column_stack([width * np.cos(angle), width * np.sin(angle), height])


def exposed_areas(xyz: np.ndarray, radius: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Area of each sphere that lies inside no other one."""
    open_points = np.full(len(xyz), len(points))
    for i, j in near_pairs(xyz, xyz, 2 * radius.max(), _PAIRS):
        away = xyz[j] - xyz[i]
        distance = (away**2).sum(axis=1)
        meets = (i != j) & (distance < (radius[i] + radius[j]) ** 2)
        i, j, away, distance = i[meets], j[meets], away[meets], distance[meets]
        # A point of sphere i is inside sphere j beyond this height towards j.
        height = (radius[i] ** 2 + distance - radius[j] ** 2) / (2 * radius[i])
        # Spheres that cover most come first; later ones meet only the points still open.
        order = np.lexsort((height / np.sqrt(np.maximum(distance, np.finfo(float).tiny)), i))
        away, height = away[order], height[order, None]
        atoms, first = np.unique(i, return_index=True)
        for atom, start, stop in zip(atoms, first, [*first[1:], len(i)]):
            left = points
            while start < stop and len(left):
                end = min(stop, start + _SPHERES * len(points) // len(left))
                left = left[~(away[start:end] @ left.T > height[start:end]).any(axis=0)]
                start = end
            open_points[atom] = len(left)
    return open_points / len(points) * 4 * np.pi * radius**2


def sphere_radius(probe: float = PROBE) -> Column:
    """Radius of an atom by the first letter of its name, plus that of the probe."""
    element = F.substring(F.trim("atom_name"), 1, 1)
    return F.coalesce(*(F.when(element == e, r) for e, r in RADII.items()), F.lit(OTHER_RADIUS)) + probe


def solvent_exposure(rows: DataFrame, probe: float = PROBE, points: int = POINTS) -> DataFrame:
    """``(run_id, frame, res_id, area)``: exposed area of each residue, in square Angstrom.

    ``rows`` are deduplicated labelled rows of the solute.  An atom is a sphere
    of its element's radius plus ``probe``.  The surface is sampled at
    ``points`` places per atom, each checked only against the atoms of nearby
    cells.  A task holds the solute of one frame at a time.
    """
    places = sphere_points(points)

    def measure(frame: pd.DataFrame) -> pd.DataFrame:
        area = exposed_areas(frame[["x", "y", "z"]].to_numpy(dtype=float), frame["radius"].to_numpy(dtype=float), places)
        total = pd.Series(area).groupby(frame["res_id"].to_numpy()).sum()
        return pd.DataFrame({"run_id": frame["run_id"].iloc[0], "frame": frame["frame"].iloc[0], "res_id": total.index, "area": total.to_numpy()})

    return rows.select("run_id", "frame", "res_id", "x", "y", "z", sphere_radius(probe).alias("radius")).groupBy("run_id", "frame").applyInPandas(
        measure, "run_id bigint, frame int, res_id int, area double"
    )
