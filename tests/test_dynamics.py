"""Motion and shape jobs against brute force on small made-up frames."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from mdspark.operators.frames import number_frames, unbroken_series
from mdspark.plans import analysis, dynamics

from helpers import coords, frame_of


def as_rows(frames, run=1):
    return [row for f, pts in enumerate(frames, start=1) for row in frame_of([tuple(map(float, p)) for p in pts], f, run)]


def refs(spark, *runs):
    return spark.createDataFrame([(r, 1) for r in runs], "run_id bigint, ref_frame int")


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_frames_are_numbered_in_order(spark, block):
    frames = {1: [-5, 2, 3, 7, 8, 9, 30], 2: [4]}
    df = spark.createDataFrame([(r, f) for r, fs in frames.items() for f in fs], "run_id bigint, frame int")
    got = {(r["run_id"], r["frame"]): r["rank"] for r in number_frames(df, block).collect()}
    assert got == {(r, f): k for r, fs in frames.items() for k, f in enumerate(fs)}


@pytest.mark.parametrize("block", [1, 2, 5, 1000])
def test_series_are_unbroken_across_blocks(spark, block):
    rng = np.random.default_rng(block)
    held = {k: sorted(rng.choice(40, size=n, replace=False).tolist()) for k, n in (("a", 30), ("b", 8), ("c", 40))}
    want = []
    for k, ranks in held.items():
        for _, group in itertools.groupby(enumerate(ranks), lambda p: p[1] - p[0]):
            series = [r for _, r in group]
            want.append((k, series[0], series[-1], series[0] * 10, series[-1] * 10))
    df = spark.createDataFrame([(k, r * 10, r) for k, rs in held.items() for r in rs], "key string, frame int, rank int")
    assert sorted(map(tuple, unbroken_series(df, ["key"], block).collect())) == sorted(want)


def test_lifetimes_add_up_to_the_frames_that_hold_a_bond(spark, medium):
    series = dynamics.hbond_lifetimes(spark, medium)
    frames = dynamics._complete_frames(spark, medium)
    key = ["run_id", "acceptor_id", "donor_id"]
    held = analysis.hydrogen_bonds(spark, medium).select(*key, "frame").distinct().join(frames, ["run_id", "frame"])
    total = series.groupBy(*key).agg(F.sum("n_frames").alias("n"))
    assert total.count() > 0
    assert sorted(map(tuple, total.collect())) == sorted(map(tuple, held.groupBy(*key).count().collect()))


def test_report_has_every_run_and_agrees_with_its_parts(spark, medium, tmp_path):
    got = {r["run_id"]: r for r in dynamics.run_report(spark, medium, str(tmp_path)).collect()}
    runs = analysis.clean_runs(spark, medium).filter("system_name is not null").collect()
    assert set(got) == {r["run_id"] for r in runs}
    quality = analysis.frame_quality(spark, medium)
    counts = {r["run_id"]: r["n"] for r in quality.filter("status = 'complete'").groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    assert {r: v["n_complete"] for r, v in got.items()} == {r: counts.get(r, 0) for r in got}
    radius = dynamics.radius_of_gyration(spark, medium).groupBy("run_id").agg(F.avg("radius").alias("r")).collect()
    assert {r["run_id"]: pytest.approx(r["r"]) for r in radius} == {r: v["mean_gyration"] for r, v in got.items() if v["mean_gyration"]}
    held = spark.read.parquet(f"{tmp_path}/quarantine").select("run_id", "frame").distinct().count()
    assert held == quality.filter("status <> 'complete'").count()
