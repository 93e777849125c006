"""Delivery checks: frame completeness and missing frame numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAP_BLOCK = 4096

STATUS_COMPLETE = "complete"
STATUS_TRUNCATED = "truncated"
STATUS_NAN = "nan"


def frame_counts(coords: DataFrame) -> DataFrame:
    """Per delivered ``(run_id, frame)``: atoms present, NaN atoms and rows.

    One exchange on ``(run_id, frame)`` serves both aggregation levels (per
    atom, then per frame), so counting distinct atoms costs no second
    shuffle.
    """
    nan = F.isnan("x") | F.isnan("y") | F.isnan("z")
    per_atom = (
        coords.select("run_id", "frame", "atom_id", nan.cast("int").alias("is_nan"))
        .repartition("run_id", "frame")
        .groupBy("run_id", "frame", "atom_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("is_nan").alias("is_nan"))
    )
    return per_atom.groupBy("run_id", "frame").agg(
        F.count(F.lit(1)).cast("int").alias("n_present"),
        F.sum("is_nan").cast("int").alias("n_nan"),
        F.sum("n_rows").alias("n_rows"),
    )


def classify(counts: DataFrame, expected: DataFrame) -> DataFrame:
    """Attach ``n_expected`` from ``(run_id, n_expected)`` and set the status."""
    df = counts.join(expected, "run_id")
    status = (
        F.when(F.col("n_nan") > 0, F.lit(STATUS_NAN))
        .when(F.col("n_present") < F.col("n_expected"), F.lit(STATUS_TRUNCATED))
        .otherwise(F.lit(STATUS_COMPLETE))
    )
    return df.select(
        "run_id",
        "frame",
        "n_present",
        F.col("n_expected").cast("int").alias("n_expected"),
        "n_nan",
        F.ceil(F.col("n_rows") / F.col("n_present")).cast("int").alias("n_deliveries"),
        status.alias("status"),
    )


def expected_atoms(runs: DataFrame, systems: DataFrame) -> DataFrame:
    """``(run_id, n_expected)``: the atom count of each run's system."""
    r = runs.select("run_id", "system_id").dropDuplicates(["run_id"])
    s = systems.select("system_id", F.col("n_atoms").alias("n_expected")).dropDuplicates(["system_id"])
    return r.join(s, "system_id", "left").select("run_id", "n_expected")


def frame_quality(coords: DataFrame, runs: DataFrame, systems: DataFrame) -> DataFrame:
    """Complete, truncated or NaN status of every delivered frame."""
    return classify(frame_counts(coords), expected_atoms(runs, systems))


def quarantine(coords: DataFrame, quality: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split coordinate rows into (frames fit for analysis, quarantined frames)."""
    bad = quality.filter(F.col("status") != STATUS_COMPLETE).select("run_id", "frame", "status")
    good = coords.join(bad, ["run_id", "frame"], "left_anti")
    held = coords.join(bad, ["run_id", "frame"], "inner")
    return good, held


def frame_gaps(coords: DataFrame, block: int = GAP_BLOCK) -> DataFrame:
    """Frame numbers missing strictly between each run's first and last frame.

    Candidate numbers are generated block by block (``block`` frames per
    row, blocks spread over tasks), then anti-joined with the delivered
    frames.  No run's frame list is ever gathered in one task, however long
    the run.
    """
    frames = coords.select("run_id", "frame").distinct()
    bounds = frames.groupBy("run_id").agg(F.min("frame").alias("lo"), F.max("frame").alias("hi"))
    inner = bounds.filter(F.col("hi") - F.col("lo") > 1)
    b = F.lit(block)
    blocks = inner.select(
        "run_id", "lo", "hi", F.explode(F.sequence(F.floor((F.col("lo") + 1) / b), F.floor((F.col("hi") - 1) / b))).alias("block")
    ).repartition("run_id", "block")
    start = F.greatest(F.col("block") * b, F.col("lo") + 1).cast("int")
    stop = F.least(F.col("block") * b + b - 1, F.col("hi") - 1).cast("int")
    candidates = blocks.filter(start <= stop).select("run_id", F.explode(F.sequence(start, stop)).alias("frame"))
    return candidates.join(frames, ["run_id", "frame"], "left_anti").select("run_id", "frame")
