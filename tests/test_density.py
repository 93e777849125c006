"""The solvent map against all images in NumPy, on made-up boxes."""

from __future__ import annotations

import numpy as np
import pytest

from mdspark.operators.density import near_images, solvent_density

from helpers import coords

EDGES = np.array([12.0, 9.0, 15.0])


def all_images(solvent, solute, reach):
    found = []
    for shift in np.ndindex(7, 7, 7):
        image = solvent + (np.array(shift) - 3) * EDGES
        found.append(image[(np.linalg.norm(image[:, None] - solute, axis=2) <= reach).any(axis=1)])
    return np.concatenate(found)


def test_images_equal_a_search_over_all_shifts():
    draws = np.random.default_rng(1)
    for reach in (2.0, 8.0):
        solvent, solute = draws.uniform(-1, 2, (40, 3)) * EDGES, draws.uniform(0.2, 1.2, (6, 3)) * EDGES
        want, found = all_images(solvent, solute, reach), near_images(solvent, solute, EDGES, reach)
        assert sorted(map(tuple, found.round(6))) == sorted(map(tuple, want.round(6)))
