"""Frame completeness and gaps on made-up deliveries."""

from __future__ import annotations

from mdspark.operators import quality
from mdspark.plans import analysis

from helpers import coords


def test_status_and_delivery_counts(spark):
    nan = float("nan")
    rows = []
    rows += [(1, 1, a, 0.0, 0.0, 0.0) for a in (1, 2, 3)] * 2          # complete, delivered twice
    rows += [(1, 2, a, 0.0, 0.0, 0.0) for a in (1, 2)]                 # truncated
    rows += [(1, 3, 1, nan, nan, nan), (1, 3, 2, 0.0, 0.0, 0.0), (1, 3, 3, 0.0, 0.0, 0.0)]
    rows += [(2, 1, 1, 0.0, 0.0, 0.0)]                                  # run without a runs row
    runs = spark.createDataFrame([(1, 10), (1, 10)], "run_id bigint, system_id bigint")
    systems = spark.createDataFrame([(10, 3)], "system_id bigint, n_atoms int")
    got = {(r["run_id"], r["frame"]): r for r in quality.frame_quality(coords(spark, rows), runs, systems).collect()}
    assert set(got) == {(1, 1), (1, 2), (1, 3)}
    assert got[(1, 1)]["status"] == "complete" and got[(1, 1)]["n_deliveries"] == 2
    assert got[(1, 2)]["status"] == "truncated" and got[(1, 2)]["n_present"] == 2
    assert got[(1, 3)]["status"] == "nan" and got[(1, 3)]["n_nan"] == 1


def test_gaps_inside_runs_only(spark):
    frames = {1: [3, 4, 8, 9, 12], 2: [1, 2, 3]}
    rows = [(r, f, 1, 0.0, 0.0, 0.0) for r, fs in frames.items() for f in fs]
    got = sorted((r["run_id"], r["frame"]) for r in quality.frame_gaps(coords(spark, rows), block=4).collect())
    assert got == [(1, 5), (1, 6), (1, 7), (1, 10), (1, 11)]


def test_frames_are_set_apart(spark, small, tmp_path):
    status = analysis.frame_quality(spark, small, str(tmp_path))
    held = spark.read.parquet(f"{tmp_path}/quarantine").select("run_id", "frame").distinct()
    good = spark.read.parquet(f"{tmp_path}/coords").select("run_id", "frame").distinct()
    assert held.count() == status.where("status <> 'complete'").count() > 0
    assert good.count() == status.where("status = 'complete'").count()
