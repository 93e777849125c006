"""Conformational states: exact leader clustering of frames over many tasks.

Taken in order, a frame founds a state if no earlier founder lies within the
cut-off.  That looks like a loop over frames, but a founder only matters to
the frames that no founder has covered yet.  So each round takes the next few
uncovered frames of every system, finds the founders among them one after
another, and compares all frames with the new founders at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdspark.operators.blocks import positions
from mdspark.operators.trajectory import join_sized
from mdspark.session import stored

BATCH = 1024
BLOCK = ["system_id", "run_id", "part"]
FOUNDERS = "system_id bigint, first int, runs array<bigint>, founders array<int>, points array<double>"
NEAREST = "system_id bigint, run_id bigint, part bigint, frames array<int>, states array<int>, rmsd array<double>"


def fit_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Best-fit RMSD of every frame of ``a`` to every frame of ``b``, both ``(frames, atoms, 3)``."""
    a, b = (p - p.mean(axis=1, keepdims=True) for p in (a, b))
    spread = (a**2).sum(axis=(1, 2))[:, None] + (b**2).sum(axis=(1, 2))[None]
    h = a.transpose(0, 2, 1).reshape(3 * len(a), -1) @ b.transpose(1, 0, 2).reshape(a.shape[1], -1)
    h = h.reshape(len(a), 3, len(b), 3).transpose(0, 2, 1, 3)
    s = np.linalg.svd(h, compute_uv=False)
    fit = s[..., 0] + s[..., 1] + np.where(np.linalg.det(h) < 0, -1, 1) * s[..., 2]
    return np.sqrt(np.maximum(spread - 2 * fit, 0) / a.shape[1])


def _find_founders(cutoff: float):
    def run(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["run_id", "part"], ignore_index=True)
        runs, frames, points = [], [], []
        for row in batch.itertuples(index=False):
            own = np.ones(len(row.frames), bool) if row.rmsd is None else np.asarray(row.rmsd) > cutoff
            runs += [row.run_id] * int(own.sum())
            frames += np.asarray(row.frames)[own].tolist()
            points.append(positions(row.xyz, len(row.frames))[own])
        points = np.concatenate(points)
        free, chosen = np.ones(len(points), bool), []
        while free.any():
            at = int(free.argmax())
            chosen.append(at)
            free[free] = fit_distances(points[free], points[at : at + 1])[:, 0] > cutoff
            free[at] = False
        first = batch["known"].iloc[0]
        return pd.DataFrame({
            "system_id": [batch["system_id"].iloc[0]], "first": [int(first) + 1], "runs": [[runs[i] for i in chosen]],
            "founders": [[frames[i] for i in chosen]], "points": [points[chosen].ravel()]})

    return run


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nearest of the new founders for every frame of a block."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            distance = fit_distances(positions(row.xyz, len(row.frames)), positions(row.points, len(row.founders)))
            # A founder is its own state, whatever rounding leaves between equal frames.
            for i, (run, frame) in enumerate(zip(row.runs, row.founders)):
                if run == row.run_id:
                    distance[np.asarray(row.frames) == frame, i] = 0.0
            nearest = distance.argmin(axis=1)
            yield pd.DataFrame({
                "system_id": [row.system_id], "run_id": [row.run_id], "part": [row.part], "frames": [row.frames],
                "states": [nearest + row.first], "rmsd": [distance.min(axis=1)]})


def _nearer(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keep each frame's earlier state unless a new founder is nearer."""
    new = new.select(*BLOCK, F.col("states").alias("new_states"), F.col("rmsd").alias("new_rmsd"))
    both = old.join(new, BLOCK, "left")
    closer = F.zip_with("rmsd", "new_rmsd", lambda a, b: b < a)
    states = F.zip_with(closer, F.arrays_zip("states", "new_states"), lambda c, s: F.when(c, s["new_states"]).otherwise(s["states"]))
    rmsd = F.zip_with("rmsd", "new_rmsd", lambda a, b: F.least(a, b))
    seen = F.col("new_rmsd").isNotNull()
    return both.select(*BLOCK, "frames", F.when(seen, states).otherwise(F.col("states")).alias("states"), F.when(seen, rmsd).otherwise(F.col("rmsd")).alias("rmsd"))


def conformational_states(blocks: DataFrame, cutoff: float = 0.5, batch: int = BATCH) -> tuple[DataFrame, DataFrame]:
    """State of every frame, and every state's founder.

    ``blocks`` are ``frame_blocks`` with ``system_id``.  Returns
    ``(system_id, run_id, frame, state, rmsd)`` and ``(system_id, state,
    run_id, frame)``.  Frames are taken by run, then frame.  ``batch`` bounds
    the frames of one system whose order is settled in one task per round; all
    comparisons of the rest go block by block.
    """
    blocks = stored(blocks, "frame-blocks")
    spark = blocks.sparkSession
    nearest, founders = None, None
    while True:
        if nearest is None:
            free = blocks.select(*BLOCK, F.size("frames").alias("n"), F.lit(None).cast("array<double>").alias("rmsd"))
        else:
            free = nearest.select(*BLOCK, F.size(F.filter("rmsd", lambda d: d > cutoff)).alias("n"), "rmsd").filter("n > 0")
        upto = F.sum("n").over(Window.partitionBy("system_id").orderBy("run_id", "part"))
        chosen = free.withColumn("upto", upto).filter((F.col("upto") <= batch) | (F.col("upto") == F.col("n"))).drop("n", "upto")
        if founders is not None and chosen.isEmpty():
            break
        known = F.lit(0).alias("known")
        if founders is not None:
            counts = founders.groupBy("system_id").agg(F.sum(F.size("founders")).alias("known"))
            chosen, known = chosen.join(counts, "system_id"), F.col("known")
        new = stored(
            blocks.join(chosen, BLOCK).select(*BLOCK, "frames", "xyz", "rmsd", known)
            .groupBy("system_id").applyInPandas(_find_founders(cutoff), FOUNDERS), "founders")
        compared = join_sized(blocks, new, "system_id", F.size("points")).mapInPandas(_compare, NEAREST)
        nearest = stored(compared if nearest is None else _nearer(nearest, compared), "nearest")
        founders = new if founders is None else founders.unionByName(new)
    states = nearest.select("system_id", "run_id", F.explode(F.arrays_zip("frames", "states", "rmsd")).alias("f"))
    states = states.select("system_id", "run_id", F.col("f.frames").alias("frame"), F.col("f.states").alias("state"), F.col("f.rmsd").alias("rmsd"))
    found = founders.select("system_id", "first", F.posexplode(F.arrays_zip("runs", "founders")).alias("at", "f"))
    return states, found.select(
        "system_id", (F.col("first") + F.col("at")).alias("state"), F.col("f.runs").alias("run_id"), F.col("f.founders").alias("frame"))
