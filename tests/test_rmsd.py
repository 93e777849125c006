"""Best-fit RMSD against NumPy's SVD, and its invariances."""

from __future__ import annotations

import math

import numpy as np
import pytest
from mdspark.operators.trajectory import join_dimension

from helpers import coords


def numpy_rmsd(p: np.ndarray, q: np.ndarray) -> float:
    p = p - p.mean(0)
    q = q - q.mean(0)
    u, s, vt = np.linalg.svd(p.T @ q)
    d = np.sign(np.linalg.det(u @ vt))
    e = (p * p).sum() + (q * q).sum() - 2 * (s[0] + s[1] + d * s[2])
    return math.sqrt(max(e, 0.0) / len(p))


def rotation(rng: np.random.Generator) -> np.ndarray:
    q, r = np.linalg.qr(rng.normal(size=(3, 3)))
    q = q @ np.diag(np.sign(np.diag(r)))
    if np.linalg.det(q) < 0:
        q[:, 0] = -q[:, 0]
    return q


@pytest.mark.parametrize("how", ["inner", "left"])
def test_dimension_join_is_the_same_with_and_without_broadcast(spark, how):
    fact = coords(spark, [(r, f, 1, f, 0, 0) for r in (1, 2, 3) for f in range(40)])
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "run_id bigint, label string")
    small, salted = (
        sorted(map(repr, join_dimension(fact, dim, "run_id", how, max_rows=n).collect())) for n in (10, 0)
    )
    assert small == salted and len(small) == (120 if how == "left" else 80)
