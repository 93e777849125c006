"""Hydrogen bonds: donor inference, spatial pair search and bond detection.

Donors are inferred once per system from the topology (atom order), which
does not grow with the trajectory.  Bonds are searched frame by frame.  The
general pair search is a *grid equi-join*:
positions are bucketed into cubic cells of edge ``2 * hi`` and each
point of one side is sent to the 2 x 2 x 2 block of cells that can hold a
partner within ``hi`` (per axis, its own cell and the nearer neighbour).
The join key is ``(run_id, frame, cell)``, so pairs are only formed between
nearby atoms of one frame: no cartesian product, no all-pairs per frame,
and every qualifying pair is produced exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mdspark.functions import vectors as V
from mdspark.functions.neighbours import near_pairs
from mdspark.operators.select import mask_predicate

HBOND_MIN_DIST = 1.5
HBOND_MAX_DIST = 3.5
HBOND_MIN_ANGLE = 120.0
# Characters of an atom name in a topology. Some tools keep only three, which
# hides the last digit of names such as HH12 from the donor rules.
NAME_WIDTH = 4
_EPS = 1e-9


def _trimmed_atoms(atoms: DataFrame, name_width: int = NAME_WIDTH) -> DataFrame:
    return atoms.dropDuplicates(["system_id", "atom_id"]).select(
        "system_id",
        "atom_id",
        F.substring(F.trim("atom_name"), 1, name_width).alias("atom_name"),
        F.trim("res_name").alias("res_name"),
        "res_id",
    )


def donor_pairs(atoms: DataFrame, name_width: int = NAME_WIDTH) -> DataFrame:
    """Look-back donor rules over each system's atoms in topology order.

    Water and proline residues are removed first; then a hydrogen's donor is
    the previous atom if it is N or O, two back if that is N and the name
    ends in ``2``, three back if that is N and the name ends in ``3``.  Each
    rule that fires gives a row.  The window is per system: topology-sized.
    Of each name only the first ``name_width`` characters count.
    """
    a = _trimmed_atoms(atoms, name_width).filter(~F.col("res_name").isin("WAT", "PRO"))
    w = Window.partitionBy("system_id").orderBy("atom_id")
    el = F.substring("atom_name", 1, 1)
    a = a.select(
        "system_id",
        "atom_id",
        "atom_name",
        *[F.lag("atom_id", k).over(w).alias(f"id{k}") for k in (1, 2, 3)],
        *[F.lag(el, k).over(w).alias(f"el{k}") for k in (1, 2, 3)],
    ).filter(el == "H")
    # One window pass; every rule that fires contributes its donor.
    fired = F.array(
        F.when(F.col("el1").isin("N", "O"), F.col("id1")),
        F.when((F.col("el2") == "N") & F.col("atom_name").endswith("2"), F.col("id2")),
        F.when((F.col("el3") == "N") & F.col("atom_name").endswith("3"), F.col("id3")),
    )
    return a.select("system_id", F.col("atom_id").alias("h_id"), F.explode(fired).alias("donor_id")).filter(
        F.col("donor_id").isNotNull()
    )


def terminal_donors(atoms: DataFrame, name_width: int = NAME_WIDTH) -> DataFrame:
    """The RNA 5' hydroxyl: ``HO5'`` paired with the ``O5'`` that follows it."""
    a = _trimmed_atoms(atoms, name_width).filter(F.col("atom_name").isin("HO5'", "O5'") & (F.col("res_name") == "U5"))
    w = Window.partitionBy("system_id").orderBy("atom_id")
    a = a.select(
        "system_id",
        "atom_id",
        "atom_name",
        F.lead("atom_id").over(w).alias("next_id"),
        F.lead("atom_name").over(w).alias("next_name"),
    )
    return a.filter((F.col("atom_name") == "HO5'") & (F.col("next_name") == "O5'")).select(
        "system_id", F.col("atom_id").alias("h_id"), F.col("next_id").alias("donor_id")
    )


def all_donors(atoms: DataFrame, name_width: int = NAME_WIDTH) -> DataFrame:
    """Both rule sets as one multiset (a pair found twice appears twice)."""
    return donor_pairs(atoms, name_width).unionByName(terminal_donors(atoms, name_width))


def _pick(cond: Column, prefix: str) -> list[Column]:
    """Per-axis ``max`` of the position of the rows where ``cond`` holds.

    Repeated deliveries carry equal coordinates, so the maximum is that
    position; a double per column keeps the aggregate a hash aggregate.
    """
    return [F.max(F.when(cond, F.col(ax))).alias(f"{prefix}_{ax}") for ax in ("x", "y", "z")]


def locate_donors(rows: DataFrame, donors: DataFrame, keep_system: bool = False) -> DataFrame:
    """Hydrogen and donor positions of every donor pair in every frame.

    ``rows`` are atom-frame rows with ``system_id``.  Each pair becomes two
    role rows (its hydrogen and its donor) joined to the trajectory on
    ``(system_id, atom_id)``, then one aggregate per ``(run, frame, pair)``
    puts the two positions side by side: one join, no self-join of the
    trajectory.  ``max`` of equal positions makes repeated deliveries
    harmless.
    """
    pairs = donors.select("system_id", "h_id", "donor_id").distinct()
    roles = pairs.select("system_id", "h_id", "donor_id", F.explode(F.array(
        F.struct(F.col("h_id").alias("atom_id"), F.lit("h").alias("role")),
        F.struct(F.col("donor_id").alias("atom_id"), F.lit("d").alias("role")),
    )).alias("r")).select("system_id", "h_id", "donor_id", "r.atom_id", "r.role")
    joined = rows.select("run_id", "system_id", "frame", "atom_id", "x", "y", "z").join(roles, ["system_id", "atom_id"])
    located = joined.groupBy("run_id", "frame", "h_id", "donor_id", "system_id").agg(
        *_pick(F.col("role") == "h", "h"), *_pick(F.col("role") == "d", "d"),
    )
    return located.filter(F.col("h_x").isNotNull() & F.col("d_x").isNotNull()).select(
        "run_id",
        *(["system_id"] if keep_system else []),
        "frame",
        "h_id",
        "donor_id",
        "h_x", "h_y", "h_z", "d_x", "d_y", "d_z",
    )


def cell_size(hi: float) -> float:
    """Grid edge for a search radius ``hi`` (a hair wider, so rounding at a
    cell boundary can never lose a pair at exactly ``hi``)."""
    return max(2.0 * float(hi), 1e-6) * (1.0 + 1e-6) + _EPS


def home_cell(x: Column, y: Column, z: Column, size: float) -> list[Column]:
    """The cell indices of a point (points must be finite)."""
    return [F.floor(c / F.lit(size)).alias(f"c{a}") for c, a in zip((x, y, z), "xyz")]


def neighbour_cells(x: Column, y: Column, z: Column, size: float) -> Column:
    """The eight cells that can hold a point within ``size / 2`` of (x, y, z).

    Per axis: the point's own cell, and the neighbour on the side of the
    nearer face.
    """
    per_axis = []
    for c in (x, y, z):
        scaled = c / F.lit(size)
        k = F.floor(scaled)
        step = F.when(scaled - k < 0.5, F.lit(-1)).otherwise(F.lit(1))
        per_axis.append((k, k + step))
    cells = []
    for i in range(2):
        for j in range(2):
            for m in range(2):
                cells.append(F.struct(per_axis[0][i].alias("cx"), per_axis[1][j].alias("cy"), per_axis[2][m].alias("cz")))
    return F.array(*cells)


def grid_pairs(left: DataFrame, right: DataFrame, lx: Column, rx: tuple[str, str, str], hi: float,
               keys: tuple[str, ...] = ("run_id", "frame")) -> DataFrame:
    """Candidate pairs of ``left`` and ``right`` rows within ``hi`` of each other.

    ``lx`` is a triple of Columns of ``left``; ``rx`` names the coordinate
    columns of ``right``.  The right side is sent to its 8 candidate cells,
    the left side stays in its home cell; the equi-join on ``keys`` + cell
    yields each close pair once.  Non-finite points never pair.
    """
    size = cell_size(hi)
    lf = left.filter(V.all_finite([lx])).select("*", *home_cell(*lx, size))
    r3 = tuple(F.col(c) for c in rx)
    rf = right.filter(V.all_finite([r3])).select("*", F.explode(neighbour_cells(*r3, size)).alias("cell")).select(
        "*", F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy"), F.col("cell.cz").alias("cz")
    ).drop("cell")
    return lf.join(rf, [*keys, "cx", "cy", "cz"]).drop("cx", "cy", "cz")


def pairs_within(labelled: DataFrame, mask_a: str, mask_b: str, lo: float, hi: float) -> DataFrame:
    """All (a, b) pairs of two masked selections within ``[lo, hi]`` in a frame."""
    a = labelled.filter(mask_predicate(mask_a)).select(
        "run_id", "frame", F.col("atom_id").alias("a_id"), F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("z").alias("az")
    )
    b = labelled.filter(mask_predicate(mask_b)).select(
        "run_id", "frame", F.col("atom_id").alias("b_id"), F.col("x").alias("bx"), F.col("y").alias("by"), F.col("z").alias("bz")
    )
    cand = grid_pairs(a, b, (F.col("ax"), F.col("ay"), F.col("az")), ("bx", "by", "bz"), hi)
    d = V.distance(V.point("a"), V.point("b"))
    return cand.select("run_id", "frame", "a_id", "b_id", d.alias("distance")).filter(
        (F.col("distance") >= lo) & (F.col("distance") <= hi)
    )


def _tag() -> Column:
    """``<res_name>_<res_id>@<atom_name>``, the label half of one atom."""
    return F.concat_ws("", F.trim("res_name"), F.lit("_"), F.col("res_id").cast("string"), F.lit("@"), F.trim("atom_name"))


def bond_roles(donors: DataFrame, topology: DataFrame) -> DataFrame:
    """Per system, every part an atom plays in a bond, with its label half.

    ``(system_id, atom_id, kind, h_id, donor_id, role, tag)``: kind ``a``
    for N and O atoms (acceptors), kind ``p`` with role ``h`` or ``d`` for
    the hydrogen and the donor of each donor pair.  Topology-sized.
    """
    topo = topology.select("system_id", "atom_id", _tag().alias("tag"), F.substring(F.trim("atom_name"), 1, 1).alias("el"))
    acc = topo.filter(F.col("el").isin("N", "O")).select(
        "system_id", "atom_id", F.lit("a").alias("kind"), F.lit(None).cast("int").alias("h_id"),
        F.lit(None).cast("int").alias("donor_id"), F.lit("a").alias("role"), "tag",
    )
    pairs = donors.select("system_id", "h_id", "donor_id").distinct()
    d_tags = topo.select("system_id", F.col("atom_id").alias("donor_id"), "tag")
    parts = pairs.join(d_tags, ["system_id", "donor_id"]).select(
        "system_id", "h_id", "donor_id", "tag",
        F.explode(F.array(
            F.struct(F.col("h_id").alias("atom_id"), F.lit("h").alias("role")),
            F.struct(F.col("donor_id").alias("atom_id"), F.lit("d").alias("role")),
        )).alias("r"),
    ).select("system_id", F.col("r.atom_id").alias("atom_id"), F.lit("p").alias("kind"), "h_id", "donor_id",
             F.col("r.role").alias("role"), "tag")
    return acc.unionByName(parts)


_PLACES = [f"{c}_{axis}" for c in "dha" for axis in "xyz"]
_NEAR_BOND = "run_id bigint, frame int, acceptor_id int, donor_id int, h_id int, label string, " + ", ".join(f"{c} double" for c in _PLACES)


def _near_bonds(max_dist: float, min_angle: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that finds a frame's bonds, with a hair of room beyond both limits."""
    reach = cell_size(max_dist) / 2
    widest = np.cos(np.radians(min(max(min_angle, 0.0), 180.0))) + 1e-6

    def find(frame: pd.DataFrame) -> pd.DataFrame:
        acceptors, pairs = frame[frame["is_acceptor"]], frame[~frame["is_acceptor"]]
        a, d, h = (rows[[f"{c}_{axis}" for axis in "xyz"]].to_numpy(dtype=float) for rows, c in ((acceptors, "p"), (pairs, "p"), (pairs, "h")))
        found = [np.empty((2, 0), int)]
        for i, j in near_pairs(d, a, reach):
            to_donor, to_acceptor = d[i] - h[i], a[j] - h[i]
            sides = np.sqrt((to_donor**2).sum(axis=1) * (to_acceptor**2).sum(axis=1))
            wide = (to_donor * to_acceptor).sum(axis=1) <= widest * sides
            found.append(np.stack([i[wide], j[wide]]))
        i, j = np.concatenate(found, axis=1)
        pair, acceptor = pairs.iloc[i], acceptors.iloc[j]
        return pd.DataFrame({
            "run_id": frame["run_id"].iloc[0], "frame": frame["frame"].iloc[0], "acceptor_id": acceptor["id"].to_numpy(),
            "donor_id": pair["donor_id"].to_numpy(), "h_id": pair["id"].to_numpy(),
            "label": acceptor["tag"].to_numpy(dtype=object) + "-" + pair["tag"].to_numpy(dtype=object),
            **dict(zip(_PLACES, np.hstack([d[i], h[i], a[j]]).T)),
        })

    return find


def hydrogen_bonds(
    rows: DataFrame,
    donors: DataFrame,
    topology: DataFrame,
    min_dist: float = HBOND_MIN_DIST,
    max_dist: float = HBOND_MAX_DIST,
    min_angle: float = HBOND_MIN_ANGLE,
) -> DataFrame:
    """Donor-hydrogen-acceptor triples within the distance and angle limits.

    ``rows`` are water-free atom-frame rows with ``system_id`` (repeats
    allowed); ``donors`` are ``(system_id, h_id, donor_id)``; ``topology``
    gives ``(system_id, atom_id, atom_name, res_name, res_id)`` for the
    labels.  Acceptors are all N and O atoms, proline and the donor's own
    residue included.  A triple is kept when the donor-acceptor distance
    lies in ``[min_dist, max_dist]`` and the angle at the hydrogen is at
    least ``min_angle`` degrees.

    One pass, one shuffle: rows are tagged with their bond roles in a
    map-side join and hash-partitioned by ``(run_id, frame)``.  An aggregate
    that reuses that partitioning puts each donor pair's hydrogen and donor
    side by side (and collapses repeated deliveries).  Then each frame's
    close pairs are found through a grid of cells; a task holds the polar
    atoms of one frame at a time, and only triples near the limits leave it.
    """
    roles = bond_roles(donors, topology)
    tagged = rows.select("run_id", "system_id", "frame", "atom_id", "x", "y", "z").join(roles, ["system_id", "atom_id"])
    is_acc, is_h = F.col("kind") == "a", F.col("role") == "h"
    # The label half is fixed by the entity (an acceptor's own tag, a pair's
    # donor tag), so it is part of the grouping key rather than aggregated.
    entities = (
        tagged.repartition("run_id", "frame")
        .groupBy(
            "run_id", "frame", is_acc.alias("is_acceptor"), F.when(is_acc, F.col("atom_id")).otherwise(F.col("h_id")).alias("id"),
            F.coalesce("donor_id", F.lit(0)).alias("donor_id"), "tag",
        )
        .agg(*_pick(~is_h, "p"), *_pick(is_h, "h"))
    )
    place, hydrogen = V.point("p_"), V.point("h_")
    usable = V.all_finite([place]) & (F.col("is_acceptor") | V.all_finite([hydrogen]))
    close = entities.filter(usable).groupBy("run_id", "frame").applyInPandas(_near_bonds(max_dist, min_angle), _NEAR_BOND)
    donor, hydrogen, acceptor = (V.point(f"{c}_") for c in "dha")
    return close.select(
        "run_id", "frame", "acceptor_id", "donor_id", "h_id", "label",
        V.distance(donor, acceptor).alias("distance"), V.vertex_angle(donor, hydrogen, acceptor).alias("angle"),
    ).filter(F.col("distance").between(min_dist, max_dist) & (F.col("angle") >= min_angle))


def hbond_occupancy(bonds: DataFrame, frames: DataFrame) -> DataFrame:
    """Share of each run's frames in which each bond label occurs.

    ``frames`` holds ``(run_id, frame)`` of every delivered frame (repeats
    allowed).  Bonds are few compared with the trajectory, so the distinct
    frame count per label is cheap.
    """
    per_run = frames.select("run_id", "frame").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("run_frames"))
    per_label = bonds.groupBy("run_id", "label").agg(
        F.countDistinct("frame").cast("int").alias("n_frames"), F.avg("distance").alias("mean_distance")
    )
    return per_label.join(per_run, "run_id").select(
        "run_id",
        "label",
        "n_frames",
        (F.col("n_frames") / F.col("run_frames")).alias("occupancy"),
        "mean_distance",
    )
