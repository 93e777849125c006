"""Per-frame measurements: distances, angles and torsions.

Each measurement picks a few atoms out of every frame with one aggregate
keyed by ``(run_id, frame)``.  The pick is a ``max`` or ``min``, which is
idempotent, so repeated deliveries need no dedup and the aggregate
combines map-side: only the picked atoms cross the network.  Picks are
per number column (``max`` of a coordinate, or ``min_by`` a coordinate
ordered by atom number), never of a struct, so the aggregate stays a hash
aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mdspark.functions import vectors as V
from mdspark.operators.select import atom_name, mask_predicate


def lowest_atom(cond: Column, prefix: str) -> list[Column]:
    """Aggregates for the lowest-numbered atom where ``cond`` holds.

    ``<prefix>_id`` and its ``<prefix>_x``, ``_y``, ``_z``: ``min_by`` skips
    rows whose ordering is null, so the coordinates are those of that atom.
    The buffers are plain numbers, so this stays a hash aggregate.
    """
    order = F.when(cond, F.col("atom_id"))
    return [F.min(order).alias(f"{prefix}_id")] + [
        F.min_by(F.col(ax), order).alias(f"{prefix}_{ax}") for ax in ("x", "y", "z")
    ]


def atom_struct(prefix: str) -> Column:
    """``(id, x, y, z)`` of a ``lowest_atom`` pick; null when no atom matched."""
    fields = [F.col(f"{prefix}_id").alias("id")] + [F.col(f"{prefix}_{ax}").alias(ax) for ax in ("x", "y", "z")]
    return F.when(F.col(f"{prefix}_id").isNotNull(), F.struct(*fields))


def pick_atoms(coords: DataFrame, atom_ids: Sequence[int]) -> DataFrame:
    """``(run_id, frame, p0, p1, ...)``: positions of the given atoms per frame.

    A frame appears when any of the atoms was delivered; a missing atom is a
    null struct.  Coordinates are never null, so a null ``x`` means the atom
    is missing from the frame.
    """
    ids = [int(i) for i in atom_ids]
    aggs = [
        F.max(F.when(F.col("atom_id") == i, F.col(ax))).alias(f"p{k}{ax}")
        for k, i in enumerate(ids) for ax in ("x", "y", "z")
    ]
    picked = coords.filter(F.col("atom_id").isin(sorted(set(ids)))).groupBy("run_id", "frame").agg(*aggs)
    return picked.select(
        "run_id",
        "frame",
        *[
            F.when(F.col(f"p{k}x").isNotNull(), F.struct(*[F.col(f"p{k}{ax}").alias(ax) for ax in ("x", "y", "z")])).alias(f"p{k}")
            for k in range(len(ids))
        ],
    )


def distance(coords: DataFrame, i: int, j: int) -> DataFrame:
    """Euclidean distance between atoms ``i`` and ``j`` in every frame."""
    picked = pick_atoms(coords, [i, j])
    return picked.select("run_id", "frame", V.distance(V.fields("p0"), V.fields("p1")).alias("distance"))


def distance_by_name(labelled: DataFrame, name1: str, res1: int, name2: str, res2: int) -> DataFrame:
    """Distance between two atoms each named by (atom name, residue number).

    When several atoms match a side, the one with the smallest ``atom_id``
    is used; ``atom1``/``atom2`` report the ids (null when missing).
    """
    side1 = (atom_name() == name1.strip()) & (F.col("res_id") == res1)
    side2 = (atom_name() == name2.strip()) & (F.col("res_id") == res2)
    picked = (
        labelled.filter(side1 | side2).groupBy("run_id", "frame")
        .agg(*lowest_atom(side1, "a"), *lowest_atom(side2, "b"))
        .select("run_id", "frame", atom_struct("a").alias("a"), atom_struct("b").alias("b"))
    )
    return picked.select(
        "run_id",
        "frame",
        F.col("a.id").alias("atom1"),
        F.col("b.id").alias("atom2"),
        V.distance(V.fields("a"), V.fields("b")).alias("distance"),
    )


def distance_between(labelled: DataFrame, mask1: str, mask2: str) -> DataFrame:
    """Distance between the centroids of two masked selections per frame.

    Both centroids come from one aggregate with conditional averages, so
    the trajectory is scanned and shuffled once, not once per selection.
    """
    in1, in2 = mask_predicate(mask1), mask_predicate(mask2)
    aggs = []
    for tag, cond in (("a", in1), ("b", in2)):
        for ax in ("x", "y", "z"):
            aggs.append(F.avg(F.when(cond, F.col(ax))).alias(f"{tag}{ax}"))
        aggs.append(F.count(F.when(cond, F.lit(1))).alias(f"n_{tag}"))
    per_frame = labelled.filter(in1 | in2).groupBy("run_id", "frame").agg(*aggs)
    a = (F.col("ax"), F.col("ay"), F.col("az"))
    b = (F.col("bx"), F.col("by"), F.col("bz"))
    return per_frame.filter((F.col("n_a") > 0) & (F.col("n_b") > 0)).select(
        "run_id", "frame", V.distance(a, b).alias("distance")
    )


def angle(coords: DataFrame, a: int, b: int, c: int, unit: str = "degrees") -> DataFrame:
    """Angle at vertex ``b`` of atoms ``a``-``b``-``c`` in every frame."""
    picked = pick_atoms(coords, [a, b, c])
    value = V.vertex_angle(V.fields("p0"), V.fields("p1"), V.fields("p2"), unit)
    return picked.select("run_id", "frame", value.alias("angle"))


def dihedral(coords: DataFrame, a: int, b: int, c: int, d: int) -> DataFrame:
    """Signed torsion of atoms ``a``-``b``-``c``-``d`` in every frame."""
    picked = pick_atoms(coords, [a, b, c, d])
    value = V.torsion(V.fields("p0"), V.fields("p1"), V.fields("p2"), V.fields("p3"))
    return picked.select("run_id", "frame", value.alias("torsion"))


def backbone_dihedrals(backbone: DataFrame, by_molecule: bool = False) -> DataFrame:
    """phi, psi and omega of every residue in every frame.

    ``backbone`` holds labelled N, CA and C rows (water removed).  Each
    residue's three atoms (the lowest-numbered of each name present) are
    pivoted by one hash aggregate on ``(run_id, frame, res_id)``; neighbours
    ``i-1`` and ``i+1`` *by number* come from range windows over the frame, so a missing residue gives
    nulls instead of borrowing a more distant one.  Clustering the input by
    frame (as ``attach_topology`` does by default) lets the aggregate and the
    window reuse that exchange.
    """
    name = atom_name()
    res = (
        backbone.groupBy("run_id", "frame", "res_id")
        .agg(
            *lowest_atom(name == "N", "n"),
            *lowest_atom(name == "CA", "ca"),
            *lowest_atom(name == "C", "c"),
            F.min("mol_id").alias("mol_id"),
        )
        .select("run_id", "frame", "res_id", atom_struct("n").alias("n"), atom_struct("ca").alias("ca"),
                atom_struct("c").alias("c"), "mol_id")
    )
    w = Window.partitionBy("run_id", "frame").orderBy("res_id")
    prev, nxt = w.rangeBetween(-1, -1), w.rangeBetween(1, 1)
    res = res.select(
        "run_id",
        "frame",
        "res_id",
        "n",
        "ca",
        "c",
        F.first("c").over(prev).alias("prev_c"),
        F.first("ca").over(prev).alias("prev_ca"),
        F.first("mol_id").over(prev).alias("prev_mol"),
        F.first("n").over(nxt).alias("next_n"),
        F.first("mol_id").over(nxt).alias("next_mol"),
        "mol_id",
    )
    n, ca, c = V.fields("n"), V.fields("ca"), V.fields("c")
    phi = V.torsion(V.fields("prev_c"), n, ca, c)
    psi = V.torsion(n, ca, c, V.fields("next_n"))
    omega = V.torsion(V.fields("prev_ca"), V.fields("prev_c"), n, ca)
    if by_molecule:
        same_prev = F.col("prev_mol").isNotNull() & (F.col("prev_mol") == F.col("mol_id"))
        same_next = F.col("next_mol").isNotNull() & (F.col("next_mol") == F.col("mol_id"))
        phi, omega, psi = F.when(same_prev, phi), F.when(same_prev, omega), F.when(same_next, psi)
    return res.select("run_id", "frame", "res_id", phi.alias("phi"), psi.alias("psi"), omega.alias("omega"))


def fixed6(c: Column) -> Column:
    """Fixed decimal text with six places; null is written ``null``."""
    return F.when(c.isNull(), F.lit("null")).otherwise(F.format_string("%.6f", c))


def dihedral_report(torsions: DataFrame) -> DataFrame:
    """One report line per frame from ``backbone_dihedrals`` rows.

    ``Frame<n>: `` then, for every residue after the first, ``psi= <psi of
    the previous residue> O= <omega>Phi= <phi> ``.  A frame's residues are
    gathered into one sorted array: bounded by the system size, not by the
    trajectory length.
    """
    w = Window.partitionBy("run_id", "frame").orderBy("res_id")
    pieces = torsions.select(
        "run_id",
        "frame",
        "res_id",
        F.lag("res_id").over(w).alias("prev_res"),
        F.concat(
            F.lit("psi= "), fixed6(F.lag("psi").over(w)),
            F.lit(" O= "), fixed6(F.col("omega")),
            F.lit("Phi= "), fixed6(F.col("phi")), F.lit(" "),
        ).alias("piece"),
    )
    kept = F.when(F.col("prev_res").isNotNull(), F.struct("res_id", "piece"))
    per_frame = pieces.groupBy("run_id", "frame").agg(F.sort_array(F.collect_list(kept)).alias("parts"))
    body = F.array_join(F.transform("parts", lambda p: p.getField("piece")), "")
    return per_frame.select(
        "run_id", "frame", F.concat(F.lit("Frame"), F.col("frame").cast("string"), F.lit(": "), body).alias("line")
    )
