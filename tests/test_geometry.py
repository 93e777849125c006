"""Distances, angles and torsions on hand-sized frames."""

from __future__ import annotations

import math

import pytest

from mdspark.operators import geometry

from helpers import coords, frame_of


def _one(df, col):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


def test_distance_3_4_5(spark):
    df = coords(spark, frame_of([(0, 0, 0), (3, 4, 0)]))
    assert _one(geometry.distance(df, 1, 2), "distance") == pytest.approx(5.0)


def test_distance_is_symmetric_and_zero_on_itself(spark):
    df = coords(spark, frame_of([(0.5, -1, 2), (3, 4, -7)]))
    assert _one(geometry.distance(df, 1, 2), "distance") == _one(geometry.distance(df, 2, 1), "distance")
    assert _one(geometry.distance(df, 1, 1), "distance") == 0.0


def test_distance_missing_atom_is_null_and_nan_propagates(spark):
    df = coords(spark, frame_of([(0, 0, 0)]) + frame_of([(float("nan"),) * 3, (1, 1, 1)], frame=2))
    got = {r["frame"]: r["distance"] for r in geometry.distance(df, 1, 2).collect()}
    assert got[1] is None
    assert math.isnan(got[2])


def test_repeated_delivery_changes_nothing(spark):
    rows = frame_of([(0, 0, 0), (3, 4, 0)])
    df = coords(spark, rows + rows)
    assert _one(geometry.distance(df, 1, 2), "distance") == pytest.approx(5.0)


def test_right_angle_in_degrees_and_radians(spark):
    df = coords(spark, frame_of([(1, 0, 0), (0, 0, 0), (0, 1, 0)]))
    assert _one(geometry.angle(df, 1, 2, 3), "angle") == pytest.approx(90.0)
    assert _one(geometry.angle(df, 1, 2, 3, "radians"), "angle") == pytest.approx(math.pi / 2)
    assert _one(geometry.angle(df, 3, 2, 1), "angle") == pytest.approx(90.0)


def test_angle_with_zero_side_or_nan_is_null(spark):
    df = coords(spark, frame_of([(0, 0, 0), (0, 0, 0), (0, 1, 0)]) + frame_of(
        [(float("nan"), 0, 0), (0, 0, 0), (0, 1, 0)], frame=2))
    assert all(r["angle"] is None for r in geometry.angle(df, 1, 2, 3).collect())


def test_straight_angle_is_clamped_not_nan(spark):
    df = coords(spark, frame_of([(1e-9, 0, 0), (0, 0, 0), (-3e9, 0, 0)]))
    assert _one(geometry.angle(df, 1, 2, 3), "angle") == pytest.approx(180.0)


def test_torsion_sign(spark):
    pts = [(1, 0, 0), (0, 0, 0), (0, 0, 1), (0, 1, 1)]
    df = coords(spark, frame_of(pts))
    assert _one(geometry.dihedral(df, 1, 2, 3, 4), "torsion") == pytest.approx(90.0)
    mirrored = coords(spark, frame_of([(x, y, -z) for x, y, z in pts]))
    assert _one(geometry.dihedral(mirrored, 1, 2, 3, 4), "torsion") == pytest.approx(-90.0)


def test_torsion_of_trans_chain_is_plus_180(spark):
    df = coords(spark, frame_of([(1, 1, 0), (0, 0, 0), (0, 0, 1), (-1, -1, 1)]))
    assert _one(geometry.dihedral(df, 1, 2, 3, 4), "torsion") == 180.0


def test_torsion_of_collinear_points_is_null(spark):
    df = coords(spark, frame_of([(0, 0, 0), (0, 0, 1), (0, 0, 2), (1, 0, 3)]))
    assert _one(geometry.dihedral(df, 1, 2, 3, 4), "torsion") is None


def test_rigid_motion_keeps_geometry(spark):
    pts = [(1.2, 0.3, -0.5), (0.1, 0.2, 0.3), (-0.4, 1.5, 0.9), (0.7, 2.2, 1.8)]
    c, s = math.cos(0.7), math.sin(0.7)
    moved = [(c * x - s * y + 5, s * x + c * y - 2, z + 1) for x, y, z in pts]
    df = coords(spark, frame_of(pts) + frame_of(moved, frame=2))
    tors = [r["torsion"] for r in geometry.dihedral(df, 1, 2, 3, 4).orderBy("frame").collect()]
    angs = [r["angle"] for r in geometry.angle(df, 1, 2, 3).orderBy("frame").collect()]
    assert tors[0] == pytest.approx(tors[1])
    assert angs[0] == pytest.approx(angs[1])
