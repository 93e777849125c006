"""How fast frames change between states, and which states they prefer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POOL = ["system_id", "dt_ps", "lag"]
STEPS = 100_000
SETTLED = 1e-11


def state_changes(states: DataFrame, lags: Sequence[int]) -> DataFrame:
    """``(system_id, dt_ps, lag, from_state, to_state, n_pairs)`` over pairs of frames ``lag`` apart.

    ``states`` are ``(system_id, dt_ps, run_id, frame, state)``.  Frames meet
    by number, so a run's history spreads over all tasks.
    """
    later = states.select("run_id", "frame", F.col("state").alias("to_state"))
    ahead = states.select(
        "system_id", "dt_ps", "run_id", "frame", F.col("state").alias("from_state"), F.explode(F.array(*map(F.lit, lags))).alias("lag")
    ).withColumn("frame", F.col("frame") + F.col("lag"))
    return ahead.join(later, ["run_id", "frame"]).groupBy(*POOL, "from_state", "to_state").agg(F.count(F.lit(1)).alias("n_pairs"))


def connected_sets(counts: np.ndarray) -> np.ndarray:
    """Number of each state's set: states that all reach each other through counted changes."""
    reach = (counts > 0) | np.eye(len(counts), dtype=bool)
    while True:
        further = (reach.astype(np.float32) @ reach.astype(np.float32)) > 0
        if (further == reach).all():
            break
        reach = further
    return (reach & reach.T).argmax(axis=1)


def reversible_chain(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Likeliest transition matrix in detailed balance, and its long-run shares.

    The flows x(i,j) = x(j,i) that make the counts most likely satisfy
    x(i,j) (n(i)/x(i) + n(j)/x(j)) = c(i,j) + c(j,i), with sums n and x over
    each row; repeating that from any start leads to them.
    """
    both, row = counts + counts.T, counts.sum(axis=1)
    if len(counts) == 1:
        return np.ones((1, 1)), np.ones(1)
    flow = both / both.sum()
    for _ in range(STEPS):
        rate = row / flow.sum(axis=1)
        following = both / (rate[:, None] + rate[None])
        following /= following.sum()
        moved = np.abs(following - flow).max()
        flow = following
        if moved < SETTLED * flow.max():
            break
    share = flow.sum(axis=1)
    return flow / share[:, None], share


def _solve(pool: pd.DataFrame) -> pd.DataFrame:
    """Rows of three kinds for one pool and lag: changes, shares and relaxation times."""
    states, place = np.unique(pool[["from_state", "to_state"]].to_numpy(), return_inverse=True)
    place = place.reshape(-1, 2)
    counts = np.zeros((len(states), len(states)))
    counts[place[:, 0], place[:, 1]] = pool["n_pairs"]
    member = connected_sets(counts)
    chance, share, rows = np.full(counts.shape, np.nan), np.full(len(states), np.nan), []
    for number in np.unique(member):
        own = np.flatnonzero(member == number)
        inner = counts[np.ix_(own, own)]
        if not inner.sum():
            continue
        matrix, share[own] = reversible_chain(inner)
        chance[np.ix_(own, own)] = matrix
        root = np.sqrt(share[own])
        value = np.linalg.eigvalsh(matrix * root[:, None] / root[None])
        rows += [("time", states[own[0]], None, None, -1 / np.log(v)) for v in value if 1e-12 < v < 1 - 1e-9]
    i, j = np.nonzero(counts + counts.T)
    rows += [("change", states[a], states[b], int(counts[a, b]), None if np.isnan(chance[a, b]) else chance[a, b]) for a, b in zip(i, j)]
    rows += [("share", states[member[a]], states[a], None, share[a]) for a in range(len(states)) if not np.isnan(share[a])]
    table = pd.DataFrame(rows, columns=["kind", "one", "other", "n_pairs", "value"]).astype({"one": "Int64", "other": "Int64", "n_pairs": "Int64", "value": float})
    for i, name in enumerate(POOL):
        table.insert(i, name, pool[name].iloc[0])
    return table


def state_kinetics(changes: DataFrame) -> DataFrame:
    """Solve every pool and lag of ``state_changes``; one row per result, told apart by ``kind``.

    ``change``: from state ``one`` to ``other``, ``n_pairs`` and probability.
    ``share``: of state ``other`` in the long run, within the set whose
    smallest state is ``one``.  ``time``: a relaxation time of that set, in
    lags.  A task holds the counts between the states of one system.
    """
    return changes.groupBy(*POOL).applyInPandas(
        _solve, "system_id bigint, dt_ps double, lag int, kind string, one int, other int, n_pairs bigint, value double")
