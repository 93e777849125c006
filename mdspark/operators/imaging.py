"""Periodic imaging: wrapping coordinates and centring the first molecule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdspark.functions.box import trunc, wrap
from mdspark.operators import structure
from mdspark.operators.select import water_predicate
from mdspark.operators.trajectory import join_dimension

AXES = ("x", "y", "z")


def run_boxes(runs: DataFrame, systems: DataFrame) -> DataFrame:
    """``(run_id, box_x, box_y, box_z)`` for runs whose system has a box."""
    r = runs.select("run_id", "system_id").dropDuplicates(["run_id"])
    s = systems.select("system_id", "box_x", "box_y", "box_z").dropDuplicates(["system_id"])
    return r.join(s, "system_id").filter(
        F.col("box_x").isNotNull() & F.col("box_y").isNotNull() & F.col("box_z").isNotNull()
    ).select("run_id", "box_x", "box_y", "box_z")


def wrap_coordinates(rows: DataFrame, boxes: DataFrame, mode: str = "fold") -> DataFrame:
    """Bring every coordinate into its run's box (rows of box-less runs drop).

    ``boxes`` is per run, so it is broadcast after a size check: the join key
    is the run, and a shuffle join on it would gather a hot run in one task.
    """
    joined = join_dimension(rows, boxes, "run_id")
    return joined.select(
        "run_id", "frame", "atom_id", *[wrap(F.col(a), F.col(f"box_{a}"), mode).alias(a) for a in AXES]
    )


def auto_image_labelled(
    labelled: DataFrame, boxes: DataFrame, mode: str = "fold", anchor_mol: int = 1, frames_per_group: int = 1
) -> DataFrame:
    """Auto-image labelled rows, keeping their label columns.

    Per frame the anchor is the unweighted mean of molecule ``anchor_mol``.
    Fold mode shifts each axis by ``trunc(L/2) - trunc(anchor)`` and folds;
    periodic mode shifts by ``L/2 - anchor`` and wraps exactly.  Atoms are
    folded one by one, so molecules can split.  The anchor is a window
    aggregate over the frame: with rows clustered by frame it needs neither a
    join back nor another exchange.  With ``frames_per_group`` above 1, that
    many successive frame numbers, counted from 1, share one anchor.
    """
    group = F.col("frame") if frames_per_group == 1 else F.floor((F.col("frame") - 1) / frames_per_group)
    w = Window.partitionBy("run_id", group)
    in_anchor = F.col("mol_id") == anchor_mol
    df = join_dimension(labelled, boxes, "run_id").withColumns(
        {f"anchor_{a}": F.avg(F.when(in_anchor, F.col(a))).over(w) for a in AXES}
        | {"anchor_n": F.count(F.when(in_anchor, F.lit(1))).over(w)}
    )
    df = df.filter(F.col("anchor_n") > 0)
    shifted = {}
    for a in AXES:
        edge, anchor = F.col(f"box_{a}"), F.col(f"anchor_{a}")
        if mode == "fold":
            c = F.col(a) + trunc(edge / 2.0) - trunc(anchor)
        elif mode == "periodic":
            c = F.col(a) + edge / 2.0 - anchor
        else:
            raise ValueError(f"mode must be 'fold' or 'periodic', not {mode!r}")
        shifted[a] = wrap(c, edge, mode)
    keep = [c for c in labelled.columns if c not in AXES]
    return df.select(*keep, *[shifted[a].alias(a) for a in AXES])


def auto_image(labelled: DataFrame, boxes: DataFrame, mode: str = "fold") -> DataFrame:
    """``(run_id, frame, atom_id, x, y, z)`` after auto-imaging every frame."""
    return auto_image_labelled(labelled, boxes, mode).select("run_id", "frame", "atom_id", *AXES)


def imaged_extent(labelled: DataFrame, boxes: DataFrame, frames_per_group: int = 1) -> DataFrame:
    """Per solute atom, max then min of the fold-imaged positions."""
    imaged = auto_image_labelled(labelled, boxes, "fold", frames_per_group=frames_per_group).filter(~water_predicate())
    return structure.coordinate_extent(imaged.select("run_id", "frame", "atom_id", *AXES))
