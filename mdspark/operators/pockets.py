"""Pockets of a molecule: empty space that its atoms enclose in most frames."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdspark.operators.surface import PROBE, sphere_radius
from mdspark.operators.trajectory import join_dimension
from mdspark.session import stored

AXES = ("x", "y", "z")
CUBE = ["run_id", "ix", "iy", "iz"]
# Three axes and four space diagonals.
LINES = [(1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 1), (1, 1, -1), (1, -1, 1), (1, -1, -1)]


def near_shifts(radius: float) -> list[tuple[int, int, int]]:
    """Steps from a point's cube to every cube whose centre may lie within ``radius`` edges of the point.

    Along each axis a point is at most half an edge nearer to a cube's centre
    than its own cube's centre is.
    """
    reach = range(-int(radius) - 1, int(radius) + 2)
    return [s for s in product(reach, repeat=3) if sum(max(abs(step) - 0.5, 0.0) ** 2 for step in s) <= (1 + 1e-9) * radius**2]


def filled_cubes(xyz: np.ndarray, radius: np.ndarray, edge: float) -> tuple[np.ndarray, np.ndarray]:
    """Cubes whose centre lies inside some sphere, as a grid, and the grid's first cube."""
    first = np.floor((xyz - radius[:, None]).min(axis=0) / edge).astype(int)
    grid = np.zeros(np.floor((xyz + radius[:, None]).max(axis=0) / edge).astype(int) - first + 1, bool)
    home = np.floor(xyz / edge).astype(int)
    for shift in near_shifts(radius.max() / edge):
        cube = home + np.array(shift)
        inside = (((cube + 0.5) * edge - xyz) ** 2).sum(axis=1) < radius**2
        grid[tuple((cube[inside] - first).T)] = True
    return grid, first


def _seen(grid: np.ndarray, line: tuple[int, int, int]) -> np.ndarray:
    """Whether a filled cube lies anywhere behind each cube, against the direction of ``line``."""
    turned = grid[tuple(slice(None, None, -1) if step < 0 else slice(None) for step in line)]
    along = [axis for axis, step in enumerate(line) if step]
    moved = np.moveaxis(turned, along[0], 0)
    seen = np.zeros(moved.shape, bool)
    for at in range(1, len(moved)):
        behind = moved[at - 1] | seen[at - 1]
        if len(along) == 1:
            seen[at] = behind
        else:
            seen[at, 1:, 1:] = behind[:-1, :-1]
    seen = np.moveaxis(seen, 0, along[0])
    return seen[tuple(slice(None, None, -1) if step < 0 else slice(None) for step in line)]


def enclosed_cubes(grid: np.ndarray, lines: int) -> np.ndarray:
    """Empty cubes with filled ones on both sides on at least ``lines`` of the seven lines."""
    both = sum((_seen(grid, line) & _seen(grid, tuple(-step for step in line))).astype(np.int8) for line in LINES)
    return ~grid & (both >= lines)


def joined_cubes(cubes: np.ndarray) -> np.ndarray:
    """Number of the group of each cube, where groups hold together through faces; 0 is the largest."""
    first = cubes.min(axis=0) - 1
    label = np.full(cubes.max(axis=0) - first + 2, len(cubes))
    at = tuple((cubes - first).T)
    label[at] = np.arange(len(cubes))
    while True:
        own = label[at]
        lowest = own.copy()
        for axis in range(3):
            for step in (-1, 1):
                beside = list(at)
                beside[axis] = at[axis] + step
                lowest = np.minimum(lowest, label[tuple(beside)])
        lowest = lowest[lowest]
        if (lowest == own).all():
            break
        label[at] = lowest
    _, group, size = np.unique(own, return_inverse=True, return_counts=True)
    rank = np.empty(len(size), int)
    rank[np.argsort(-size, kind="stable")] = np.arange(len(size))
    return rank[group]


def binding_pockets(
    rows: DataFrame, frames: DataFrame, edge: float = 1.0, lines: int = 4, share: float = 0.5, probe: float = PROBE
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pockets of each run, how far each is open in every frame, and their cubes.

    ``rows`` are aligned, labelled rows of the solute; ``frames`` the ``(run_id,
    frame)`` that count.  Space is cut into cubes of ``edge``.  A pocket's cubes
    are enclosed in at least ``share`` of the frames.  Returns ``(run_id,
    pocket, volume, x, y, z)``, ``(run_id, pocket, frame, volume)`` and
    ``(run_id, pocket, ix, iy, iz)``.  A task holds one frame, or the cubes of
    one run's pockets, which the size of the molecule bounds.
    """
    def enclose(frame: pd.DataFrame) -> pd.DataFrame:
        grid, first = filled_cubes(frame[list(AXES)].to_numpy(dtype=float), frame["radius"].to_numpy(dtype=float), edge)
        cubes = np.argwhere(enclosed_cubes(grid, lines)) + first
        return pd.DataFrame({"run_id": frame["run_id"].iloc[0], "frame": frame["frame"].iloc[0], **{f"i{a}": cubes[:, i] for i, a in enumerate(AXES)}})

    def join(run: pd.DataFrame) -> pd.DataFrame:
        return run.assign(pocket=joined_cubes(run[["ix", "iy", "iz"]].to_numpy()) + 1)[["run_id", "pocket", "ix", "iy", "iz"]]

    sized = rows.select("run_id", "frame", *AXES, sphere_radius(probe).alias("radius"))
    enclosed = stored(sized.groupBy("run_id", "frame").applyInPandas(enclose, "run_id bigint, frame int, ix int, iy int, iz int"), "enclosed")
    total = frames.groupBy("run_id").agg(F.count(F.lit(1)).alias("total"))
    often = join_dimension(enclosed.groupBy(*CUBE).agg(F.count(F.lit(1)).alias("n")), total, "run_id").filter(F.col("n") >= share * F.col("total"))
    cubes = stored(often.select(*CUBE).groupBy("run_id").applyInPandas(join, "run_id bigint, pocket int, ix int, iy int, iz int"), "pockets")
    volume = (F.count(F.lit(1)) * edge**3).alias("volume")
    pockets = cubes.groupBy("run_id", "pocket").agg(volume, *[((F.avg(f"i{a}") + 0.5) * edge).alias(a) for a in AXES])
    opened = enclosed.join(cubes, CUBE).groupBy("run_id", "pocket", "frame").agg(volume)
    every = join_dimension(frames.select("run_id", "frame"), pockets.groupBy("run_id").agg(F.max("pocket").alias("pockets")), "run_id")
    every = every.select("run_id", F.explode(F.sequence(F.lit(1), "pockets")).alias("pocket"), "frame")
    return pockets, every.join(opened, ["run_id", "pocket", "frame"], "left").na.fill(0.0, ["volume"]), cubes
