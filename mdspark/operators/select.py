"""Selections: masks, frame strides and the fixed atom classes.

Every selection is a Column predicate, so it can be handed to
``attach_topology(atom_filter=...)`` and run before the dedup shuffle, or
applied to an already labelled trajectory with ``DataFrame.filter``.

Mask syntax (exact and case-sensitive, no wildcards or boolean operators):

* ``@CA,N``        atoms with one of these names;
* ``/SER,PRO``     atoms of residues with one of these names;
* ``%2-4 @CA,C``   atoms with one of these names in residues 2..4 (inclusive).

Any other prefix raises ``ValueError`` instead of silently keeping all rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BACKBONE = ("N", "CA", "C")

_RANGE = re.compile(r"^%\s*(-?\d+)\s*-\s*(-?\d+)\s+@(.+)$")


def _names(text: str) -> list[str]:
    names = [n.strip() for n in text.split(",") if n.strip()]
    if not names:
        raise ValueError("a mask needs at least one name")
    return names


def atom_name() -> Column:
    return F.trim(F.col("atom_name"))


def res_name() -> Column:
    return F.trim(F.col("res_name"))


def mask_predicate(mask: str) -> Column:
    """Parse a mask into a predicate over ``atom_name``, ``res_name``, ``res_id``."""
    if not isinstance(mask, str) or not mask.strip():
        raise ValueError("empty mask")
    m = mask.strip()
    if m[0] == "@":
        return atom_name().isin(_names(m[1:]))
    if m[0] == "/":
        return res_name().isin(_names(m[1:]))
    if m[0] == "%":
        hit = _RANGE.match(m)
        if not hit:
            raise ValueError(f"range mask needs both parts, as in '%2-4 @CA,C': {mask!r}")
        lo, hi = int(hit.group(1)), int(hit.group(2))
        if lo > hi:
            raise ValueError(f"range mask needs lo <= hi: {mask!r}")
        return F.col("res_id").between(lo, hi) & atom_name().isin(_names(hit.group(3)))
    raise ValueError(f"unknown mask prefix {m[0]!r}; use '@', '/' or '%'")


def mask(df: DataFrame, expr: str) -> DataFrame:
    return df.filter(mask_predicate(expr))


def mask_atoms(df: DataFrame, expr: str) -> DataFrame:
    if not expr.strip().startswith("@"):
        raise ValueError(f"atom mask must start with '@': {expr!r}")
    return mask(df, expr)


def mask_residues(df: DataFrame, expr: str) -> DataFrame:
    if not expr.strip().startswith("/"):
        raise ValueError(f"residue mask must start with '/': {expr!r}")
    return mask(df, expr)


def mask_range(df: DataFrame, expr: str) -> DataFrame:
    if not expr.strip().startswith("%"):
        raise ValueError(f"range mask must start with '%': {expr!r}")
    return mask(df, expr)


def frames_predicate(start: int, end: int, step: int = 1) -> Column:
    """Frames ``start, start + step, ...`` up to ``end`` inclusive."""
    if step < 1:
        raise ValueError("step must be >= 1")
    f = F.col("frame")
    return f.between(start, end) & (((f - F.lit(start)) % F.lit(step)) == 0)


def select_frames(df: DataFrame, start: int, end: int, step: int = 1) -> DataFrame:
    return df.filter(frames_predicate(start, end, step))


def select_residue(df: DataFrame, n: int) -> DataFrame:
    return df.filter(F.col("res_id") == n)


def select_atom(df: DataFrame, i: int) -> DataFrame:
    return df.filter(F.col("atom_id") == i)


def water_predicate() -> Column:
    return res_name() == "WAT"


def strip_water(df: DataFrame) -> DataFrame:
    """Drop water (``WAT``); ions stay."""
    return df.filter(~water_predicate())


def backbone_predicate(max_res: int | None = None) -> Column:
    cond = ~water_predicate() & atom_name().isin(list(BACKBONE))
    if max_res is not None:
        cond = cond & (F.col("res_id") <= max_res)
    return cond


def select_backbone(df: DataFrame, max_res: int | None = None) -> DataFrame:
    return df.filter(backbone_predicate(max_res))


def element() -> Column:
    """The element as the first letter of the name (so ``Na+`` reads as N)."""
    return F.substring(atom_name(), 1, 1)


def polar_predicate() -> Column:
    return element().isin("N", "O", "H")


def acceptor_predicate() -> Column:
    return element().isin("N", "O")


def select_polar(df: DataFrame) -> DataFrame:
    """N, O and H atoms, with ``is_acceptor`` marking the N and O ones."""
    return df.filter(polar_predicate()).withColumn("is_acceptor", acceptor_predicate())


def leading_predicate(n: int, unit: str = "residues") -> Column:
    if unit == "residues":
        return F.col("res_id") <= n
    if unit == "atoms":
        return F.col("atom_id") <= n
    raise ValueError(f"unit must be 'residues' or 'atoms', not {unit!r}")


def select_leading(df: DataFrame, n: int, unit: str = "residues") -> DataFrame:
    return df.filter(leading_predicate(n, unit))


def sort_trajectory(df: DataFrame) -> DataFrame:
    """Order by run, frame and atom (a global range-partitioned sort)."""
    return df.orderBy("run_id", "frame", "atom_id")


def first_frames(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` frames of ``df``, as ``(run_id, frame)`` in order."""
    if n < 1:
        raise ValueError("n must be >= 1")
    return df.select("run_id", "frame").dropna().distinct().orderBy("run_id", "frame").limit(n)


def preview(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in (run, frame, atom) order: a top-k, not a sort."""
    if n < 1:
        raise ValueError("n must be >= 1")
    return df.orderBy("run_id", "frame", "atom_id").limit(n)
