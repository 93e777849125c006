"""Where the solvent gathers around a molecule, as counts in cubes of space."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdspark.functions.neighbours import near_pairs
from mdspark.operators.motion import turn_frames
from mdspark.operators.trajectory import join_dimension

AXES = ("x", "y", "z")
LEVELS = 4


def near_images(solvent: np.ndarray, solute: np.ndarray, edges: np.ndarray, reach: float) -> np.ndarray:
    """All periodic images of ``solvent`` within ``reach`` of some ``solute`` atom."""
    low, high = solute.min(axis=0) - reach, solute.max(axis=0) + reach
    first = np.ceil((low - solvent.max(axis=0)) / edges).astype(int)
    last = np.floor((high - solvent.min(axis=0)) / edges).astype(int)
    found = [np.zeros((0, 3))]
    for shift in product(*(range(a, b + 1) for a, b in zip(first, last))):
        image = solvent + np.array(shift) * edges
        image = image[((image >= low) & (image <= high)).all(axis=1)]
        near = np.zeros(len(image), bool)
        for i, _ in near_pairs(image, solute, reach):
            near[i] = True
        found.append(image[near])
    return np.concatenate(found)


def solvent_density(
    rows: DataFrame, turns: DataFrame, boxes: DataFrame, reach: float = 8.0, edge: float = 0.5, levels: int = LEVELS
) -> DataFrame:
    """``(run_id, level, ix, iy, iz, n, density)``: solvent in cubes around the aligned solute.

    ``rows`` are deduplicated atom-frame rows with ``solvent``, true for the
    atoms to count and false for the solute; ``turns`` come from
    ``frame_turns``; ``boxes`` gives each run's edges.  Cubes have ``edge`` at
    level 0, doubled at every further level.  A density of 1 is that of atoms
    spread evenly over the box.  A task finds the images of one frame at a
    time; counts are summed map-side, and coarser levels from finer ones.
    """
    def images(frame: pd.DataFrame) -> pd.DataFrame:
        xyz, counted = frame[list(AXES)].to_numpy(dtype=float), frame["solvent"].to_numpy(dtype=bool)
        edges = frame[[f"box_{a}" for a in AXES]].iloc[0].to_numpy(dtype=float)
        found = near_images(xyz[counted], xyz[~counted], edges, reach) if counted.any() and not counted.all() else np.zeros((0, 3))
        return pd.DataFrame({"run_id": frame["run_id"].iloc[0], "frame": frame["frame"].iloc[0], **{a: found[:, i] for i, a in enumerate(AXES)}})

    boxed = join_dimension(rows, boxes.filter("box_x > 0 and box_y > 0 and box_z > 0"), "run_id")
    near = boxed.groupBy("run_id", "frame").applyInPandas(images, "run_id bigint, frame int, x double, y double, z double")
    cells = [F.floor(F.col(a) / edge).cast("int").alias(f"i{a}") for a in AXES]
    finest = turn_frames(near, turns, ()).groupBy("run_id", *cells).agg(F.count(F.lit(1)).alias("n"))
    coarser = [F.floor(F.col(f"i{a}") / F.pow(F.lit(2), "level")).cast("int").alias(f"i{a}") for a in AXES]
    counts = finest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))).groupBy("run_id", "level", *coarser).agg(F.sum("n").alias("n"))
    atoms = F.count_if("solvent") / F.countDistinct("frame")
    spread = boxed.join(turns.select("run_id", "frame"), ["run_id", "frame"], "left_semi").groupBy("run_id").agg(
        F.countDistinct("frame").alias("frames"), (atoms / F.max(F.col("box_x") * F.col("box_y") * F.col("box_z"))).alias("mean"))
    volume = F.pow(F.lit(edge) * F.pow(F.lit(2), "level"), F.lit(3))
    return join_dimension(counts, spread, "run_id").select(
        "run_id", "level", "ix", "iy", "iz", "n", (F.col("n") / (F.col("frames") * volume * F.col("mean"))).alias("density"))
