"""Electrostatic energy between the residues of a molecule."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdspark.operators.blocks import positions
from mdspark.session import stored

PAIR = ["run_id", "res_a", "res_b"]
PAIRS_AT_ONCE = 1 << 22


def residue_energies(xyz: np.ndarray, charge: np.ndarray, first: np.ndarray) -> np.ndarray | None:
    """Energy between every two residues of one frame, in units of charge² over distance.

    Atoms of a residue follow each other, ``first`` tells where each begins.
    None if a position isn't finite or two atoms share one.
    """
    if not np.isfinite(xyz).all() or len(np.unique(xyz, axis=0)) < len(xyz):
        return None
    rows = np.zeros((len(xyz), len(first)))
    step = max(1, PAIRS_AT_ONCE // len(xyz))
    for start in range(0, len(xyz), step):
        part = slice(start, start + step)
        distance = np.sqrt(((xyz[part, None] - xyz[None]) ** 2).sum(axis=2))
        distance[np.arange(len(distance)), np.arange(start, start + len(distance))] = np.inf
        rows[part] = np.add.reduceat(charge / distance, first, axis=1)
    return np.add.reduceat(charge[:, None] * rows, first, axis=0)


def _per_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number, mean and summed squares about it of a block's energies, per pair of residues."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            residue, charge = np.asarray(row.residues), np.asarray(row.charges)
            order = np.argsort(residue, kind="stable")
            number, first = np.unique(residue[order], return_index=True)
            frames = [residue_energies(f, charge[order], first) for f in positions(row.xyz, len(row.frames))[:, order]]
            frames = [f for f in frames if f is not None]
            if not frames or len(number) < 2:
                continue
            a, b = np.triu_indices(len(number), 1)
            energy = np.stack([f[a, b] for f in frames])
            mean = energy.mean(axis=0)
            yield pd.DataFrame({
                "run_id": [row.run_id] * len(a), "res_a": number[a], "res_b": number[b], "n": len(frames), "mean": mean,
                "squares": ((energy - mean) ** 2).sum(axis=0)})


def mean_energies(blocks: DataFrame, run_type: str = "bigint") -> DataFrame:
    """``(run_id, res_a, res_b, energy, spread, n_frames)`` over all frames of a run.

    ``blocks`` are ``frame_blocks`` with ``residues`` and ``charges`` of the
    atoms, in the order of the positions.  There is no cut-off, so a frame's
    work grows with the square of its atoms; blocks of frames go to different
    tasks, and only a few numbers per pair of residues leave them.
    """
    parts = stored(blocks.mapInPandas(_per_block, f"run_id {run_type}, res_a int, res_b int, n long, mean double, squares double"), "energies")
    total = parts.groupBy(*PAIR).agg(F.sum("n").alias("n_frames"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("energy"))
    apart = F.col("mean") - F.col("energy")
    return parts.join(total, PAIR).groupBy(*PAIR, "energy", "n_frames").agg(
        F.sqrt(F.sum(F.col("squares") + F.col("n") * apart * apart) / F.col("n_frames")).alias("spread")
    ).select(*PAIR, "energy", "spread", F.col("n_frames").cast("int").alias("n_frames"))
