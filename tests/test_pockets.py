"""Pockets against a cube-by-cube search, on made-up shells of atoms."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from mdspark.operators.pockets import LINES, binding_pockets, enclosed_cubes, filled_cubes, joined_cubes, near_shifts
from mdspark.operators.surface import sphere_points


def test_enclosed_cubes_equal_a_walk_along_every_line():
    grid = np.random.default_rng(1).random((7, 9, 8)) < 0.3

    def meets(cube, line):
        while True:
            cube = cube + line
            if (cube < 0).any() or (cube >= grid.shape).any():
                return False
            if grid[tuple(cube)]:
                return True

    for least in (1, 4):
        want = [tuple(c) for c in np.argwhere(~grid) if sum(meets(c, np.array(d)) and meets(c, -np.array(d)) for d in LINES) >= least]
        assert [tuple(c) for c in np.argwhere(enclosed_cubes(grid, least))] == want and want


def test_filled_and_joined_cubes():
    draws = np.random.default_rng(2)
    xyz, radius = draws.uniform(-6, 6, (9, 3)), draws.uniform(1, 3, 9)
    grid, first = filled_cubes(xyz, radius, 0.7)
    centres = (np.indices(grid.shape).reshape(3, -1).T + first + 0.5) * 0.7
    assert (grid.ravel() == (np.linalg.norm(centres[:, None] - xyz, axis=2) < radius).any(axis=1)).all()
    snake = np.array([(0, 0, 0), (5, 5, 5), (0, 0, 1), (0, 1, 1), (1, 2, 1), (0, 2, 1), (5, 5, 6), (9, 9, 9), (6, 6, 6)])
    assert joined_cubes(snake).tolist()[:7] == [0, 1, 0, 0, 0, 0, 1]


def test_a_hollow_shell_holds_one_pocket(spark):
    # A shell of carbons around an empty middle; in the last of four frames it is filled.
    shell, rows = 8 * sphere_points(150), []
    for frame in (1, 2, 3, 4):
        inner = 3 * sphere_points(40) if frame == 4 else np.zeros((0, 3))
        rows += [(1, frame, "C", *map(float, p)) for p in np.concatenate([shell, inner, 100 + shell[:1]])]
    table = spark.createDataFrame(rows, "run_id long, frame int, atom_name string, x double, y double, z double")
    frames = table.select("run_id", "frame").distinct()
    pockets, opened, cubes = (df.collect() for df in binding_pockets(table, frames))
    largest = next(r for r in pockets if r["pocket"] == 1)
    assert largest["volume"] == pytest.approx(4 / 3 * np.pi * 4.9**3, rel=0.15)
    assert [abs(largest[a]) < 0.2 for a in "xyz"] == [True] * 3
    size = {r["frame"]: r["volume"] for r in opened if r["pocket"] == 1}
    assert size[1] == size[2] == size[3] == largest["volume"] and size[4] < 0.2 * size[1]
    assert sum(r["pocket"] == 1 for r in cubes) == largest["volume"]


def test_only_cubes_within_reach_of_an_atom_are_looked_at():
    draws = np.random.default_rng(4)
    for radius in (0.4, 2.6, 3.2):
        steps = set(near_shifts(radius))
        around = np.array(list(product(range(-6, 7), repeat=3)))
        for place in draws.uniform(0, 1, (200, 3)):
            inside = ((around + 0.5 - place) ** 2).sum(axis=1) < radius**2
            assert steps.issuperset(map(tuple, around[inside].tolist()))
    assert len(near_shifts(3.2)) < 300
