"""Per-atom and per-frame aggregates: averages, extents, centroids, centring.

Inputs are deduplicated atom-frame rows (``trajectory.dedup`` or
``trajectory.attach_topology``) unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdspark.functions.vectors import is_finite


def average_structure(rows: DataFrame) -> DataFrame:
    """Mean position of each atom over its distinct frames (no fitting).

    ``rows`` must be one row per ``(run_id, frame, atom_id)``.  Sums combine
    map-side, so an atom's frames never meet in one task.  A NaN in any frame
    makes that mean NaN.
    """
    return rows.groupBy("run_id", "atom_id").agg(
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.avg("z").alias("z"),
        F.count(F.lit(1)).cast("int").alias("n_frames"),
    )


def coordinate_extent(coords: DataFrame) -> DataFrame:
    """Per atom, the largest then smallest x, y, z over all finite rows.

    Maximum and minimum are idempotent, so repeated deliveries need no dedup
    shuffle here: the aggregate combines map-side and only partial extents
    cross the network.  Rows with a NaN coordinate are ignored.
    """
    finite = coords.filter(is_finite(F.col("x"), F.col("y"), F.col("z")))
    return finite.groupBy("run_id", "atom_id").agg(
        F.max("x").alias("max_x"),
        F.max("y").alias("max_y"),
        F.max("z").alias("max_z"),
        F.min("x").alias("min_x"),
        F.min("y").alias("min_y"),
        F.min("z").alias("min_z"),
    )


def centroid(rows: DataFrame) -> DataFrame:
    """Unweighted centre of the given rows in every frame."""
    return rows.groupBy("run_id", "frame").agg(
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.avg("z").alias("z"),
        F.count(F.lit(1)).cast("int").alias("n_atoms"),
    )


def center(rows: DataFrame) -> DataFrame:
    """Subtract each frame's unweighted centroid from its atoms.

    A window over the frame (no ordering) avoids a join back; with rows
    clustered ``BY_FRAME`` it adds no exchange.
    """
    w = Window.partitionBy("run_id", "frame")
    return rows.select(
        "run_id",
        "frame",
        "atom_id",
        (F.col("x") - F.avg("x").over(w)).alias("x"),
        (F.col("y") - F.avg("y").over(w)).alias("y"),
        (F.col("z") - F.avg("z").over(w)).alias("z"),
    )


def reference_frames(rows: DataFrame, frame: int | None = None) -> DataFrame:
    """``(run_id, ref_frame)``: the given frame, or each run's smallest one.

    The minimum aggregates map-side, so a hot run costs one partial row per
    task, not a group in one task.
    """
    if frame is None:
        return rows.groupBy("run_id").agg(F.min("frame").alias("ref_frame"))
    return rows.select("run_id").distinct().withColumn("ref_frame", F.lit(int(frame)))


def reference_positions(rows: DataFrame, frame: int | None = None) -> DataFrame:
    """``(run_id, atom_id, ref_x, ref_y, ref_z)`` of each run's reference frame."""
    refs = reference_frames(rows, frame).withColumnRenamed("ref_frame", "frame")
    return rows.join(refs, ["run_id", "frame"]).select(
        "run_id",
        "atom_id",
        F.col("x").alias("ref_x"),
        F.col("y").alias("ref_y"),
        F.col("z").alias("ref_z"),
    )


def pair_with_reference(rows: DataFrame, frame: int | None = None) -> DataFrame:
    """Each atom of every frame beside its position in the reference frame.

    Atoms missing from the reference frame give no rows.  The reference is
    one frame per run, so the adaptive planner can usually broadcast it.
    """
    ref = reference_positions(rows, frame)
    return rows.select("run_id", "frame", "atom_id", "x", "y", "z").join(ref, ["run_id", "atom_id"]).select(
        "run_id", "frame", "atom_id", "x", "y", "z", "ref_x", "ref_y", "ref_z"
    )
