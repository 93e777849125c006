"""Mask parsing and selections."""

from __future__ import annotations

import pytest

from mdspark.operators import select


def _labelled(spark):
    # the fixture topology's first residues, one frame, made-up positions
    names = [("N", "SER", 1), ("CA", "SER", 1), ("C", "SER", 1), ("O", "SER", 1),
             ("N", "PRO", 2), ("CD", "PRO", 2), ("CA", "PRO", 2), ("C", "PRO", 2),
             ("N", "ARG", 3), ("CA", "ARG", 3), ("C", "ARG", 3), ("Na+", "Na+", 4), ("O", "WAT", 5)]
    rows = [(1, 1, i + 1, n, r, ri, 1, 1.0, float(i), 0.0, 0.0) for i, (n, r, ri) in enumerate(names)]
    return spark.createDataFrame(
        rows, "run_id bigint, frame int, atom_id int, atom_name string, res_name string, res_id int, "
              "mol_id int, mass double, x double, y double, z double")


def _ids(df):
    return sorted(r["atom_id"] for r in df.collect())


def test_atom_residue_and_range_masks(spark):
    df = _labelled(spark)
    assert _ids(select.mask(df, "@CA,N")) == [1, 2, 5, 7, 9, 10]
    assert _ids(select.mask(df, "/PRO")) == [5, 6, 7, 8]
    assert _ids(select.mask(df, "%2-3 @CA,C")) == [7, 8, 10, 11]


def test_masks_are_case_sensitive_and_exact(spark):
    df = _labelled(spark)
    assert _ids(select.mask(df, "@ca")) == []
    assert _ids(select.mask(df, "@C")) == [3, 8, 11]


@pytest.mark.parametrize("bad", ["CA", "#CA", "%2-4", "%4-2 @CA", "@", ""])
def test_bad_masks_raise(bad):
    with pytest.raises(ValueError):
        select.mask_predicate(bad)


def test_water_backbone_polar(spark):
    df = _labelled(spark)
    assert _ids(select.strip_water(df)) == list(range(1, 13))
    assert _ids(select.select_backbone(df)) == [1, 2, 3, 5, 7, 8, 9, 10, 11]
    assert _ids(select.select_backbone(df, 2)) == [1, 2, 3, 5, 7, 8]
    polar = {r["atom_id"]: r["is_acceptor"] for r in select.select_polar(df).collect()}
    assert polar == {1: True, 4: True, 5: True, 9: True, 12: True, 13: True}


def test_frame_stride(spark):
    rows = [(1, f, 1, 0.0, 0.0, 0.0) for f in range(1, 12)]
    df = spark.createDataFrame(rows, "run_id bigint, frame int, atom_id int, x double, y double, z double")
    assert sorted(r["frame"] for r in select.select_frames(df, 2, 8, 3).collect()) == [2, 5, 8]
    assert sorted(r["frame"] for r in select.select_frames(df, 4, 4).collect()) == [4]


def test_leading_and_preview(spark):
    df = _labelled(spark)
    assert _ids(select.select_leading(df, 1)) == [1, 2, 3, 4]
    assert _ids(select.select_leading(df, 3, "atoms")) == [1, 2, 3]
    assert _ids(select.preview(df, 2)) == [1, 2]
