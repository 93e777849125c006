"""Physical plans keep the properties the jobs are built for.

* Aggregates over the trajectory are hash aggregates (no sort of the
  trajectory just to aggregate it).
* The ``coords`` scan reads only the columns a job uses and receives its
  filters.
* Jobs scan ``coords`` once.
"""

from __future__ import annotations

import math
import re

import pytest

from mdspark.operators import quality, select, trajectory
from mdspark.plans import analysis, files
from mdspark.plans.tables import Tables


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _walk(node):
    yield node
    for child in _children(node):
        yield from _walk(child)


def _plan(df):
    """The physical plan as Spark first plans it (before adaptive changes)."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.inputPlan()
    return plan


def _is_coords_scan(node) -> bool:
    return node.nodeName().startswith("Scan parquet") and "coords.parquet" in node.toString()


def _coords_scans(df):
    return [n for n in _walk(_plan(df)) if _is_coords_scan(n)]


def _sort_aggregates_over_coords(df):
    return [
        n for n in _walk(_plan(df))
        if n.nodeName() == "SortAggregate" and any(_is_coords_scan(m) for m in _walk(n))
    ]


def _job(spark, data_dir, name):
    """The lazy plan of a job; frame_quality returns what it stored, so its
    plan is that of the operator behind it."""
    if name == "frame_quality":
        t = Tables(spark, data_dir)
        return quality.frame_quality(t.coords, t.runs, t.systems)
    return getattr(analysis, name)(spark, data_dir)


HASH_ONLY = [
    "attach_topology", "mask_atoms", "strip_water", "select_polar", "centroid", "center",
    "distance", "angle", "dihedral", "average_structure", "coordinate_extent", "frame_quality",
    "auto_image", "imaged_extent", "locate_donors", "hydrogen_bonds", "pairs_within",
    "distance_by_name", "backbone_dihedrals", "dihedral_report",
]


@pytest.mark.parametrize("name", HASH_ONLY)
def test_trajectory_aggregates_are_hash_aggregates(spark, small, name):
    df = _job(spark, small, name)
    assert _coords_scans(df), "the job should read coords"
    assert not _sort_aggregates_over_coords(df)


@pytest.mark.parametrize("name", ["attach_topology", "hydrogen_bonds", "average_structure", "auto_image", "frame_quality"])
def test_coords_scanned_once(spark, small, name):
    assert len(_coords_scans(_job(spark, small, name))) == 1


def test_scan_reads_only_used_columns(spark, small):
    (scan,) = _coords_scans(analysis.distance(spark, small))
    schema = scan.toString()
    assert "ReadSchema" in schema and "atom_id:" in schema
    assert "ingested_at" not in schema
    (scan,) = _coords_scans(analysis.frame_gaps(spark, small))[:1]
    assert "x:" not in scan.toString() and "ingested_at" not in scan.toString()


def test_atom_filter_reaches_the_scan(spark, small):
    (scan,) = _coords_scans(analysis.select_atom(spark, small, i=5))
    text = scan.toString()
    assert "atom_id" in text and "EqualTo(atom_id,5)" in str(scan.metadata())


def test_preview_deduplicates_only_the_first_frames(spark, small):
    by_atom = [n for n in _walk(_plan(analysis.preview(spark, small, 5)))
               if n.nodeName() == "HashAggregate" and "atom_id" in n.toString().splitlines()[0] and any(_is_coords_scan(m) for m in _walk(n))]
    assert by_atom and all(any("LeftSemi" in m.toString().splitlines()[0] for m in _walk(n)) for n in by_atom)


@pytest.mark.parametrize("mask", [None, "@CA", "%2-3 @N,CA"])
def test_preview_is_the_start_of_all_rows(spark, small, mask):
    rows = analysis._labelled(spark, small, select.mask_predicate(mask) if mask else None)
    columns = ["run_id", "frame", "atom_id", "string(x)"]
    want = rows.orderBy("run_id", "frame", "atom_id").limit(700).selectExpr(*columns).collect()
    assert analysis.preview(spark, small, 700, mask).selectExpr(*columns).collect() == want


def test_tasks_grow_with_the_trajectory(spark, small, monkeypatch):
    monkeypatch.setattr(trajectory, "TASK_ROWS", 100)
    tasks = math.ceil(Tables(spark, small).coords.count() / 100)
    for name in ("attach_topology", "pair_with_reference"):
        plan = _plan(_job(spark, small, name)).toString()
        assert re.search(rf"hashpartitioning\(run_id#\d+L, frame#\d+, {tasks}\)", plan), name
    # A stored result has a file for each task that wrote rows; without the bound there are at most 8.
    assert len(analysis.write_pdb(spark, small).inputFiles()) > 8


def test_tasks_grow_with_the_frames_of_files(spark, medium, monkeypatch):
    monkeypatch.setattr(trajectory, "TASK_ROWS", 10)
    # One stored file per task that wrote rows; without the bound there are at most 8.
    assert len(files.files_auto_image_pdb(spark, medium).inputFiles()) > 8
