"""Folding and periodic wrapping on the worked example with edge 10.5."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from mdspark.functions.box import fold, periodic, wrap

VALUES = [3.0, 12.0, -1.0, -12.0, 0.0, 10.5, -10.5, float("nan")]


def _apply(spark, fn):
    df = spark.createDataFrame([(v,) for v in VALUES], "c double")
    return [r[0] for r in df.select(fn(F.col("c"), F.lit(10.5))).collect()]


def _same(got, want):
    for g, w in zip(got, want):
        if math.isnan(w):
            assert math.isnan(g)
        else:
            assert g == pytest.approx(w)


def test_fold_rule(spark):
    _same(_apply(spark, fold), [3, 2, 1, 2, 0, 0, 0.5, float("nan")])


def test_periodic_wrap(spark):
    _same(_apply(spark, periodic), [3, 1.5, 9.5, 9, 0, 0, 0, float("nan")])


def test_unknown_mode_raises():
    with pytest.raises(ValueError):
        wrap(F.col("c"), F.lit(1.0), "mirror")
