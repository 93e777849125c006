"""Periodic-box folding rules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("fold", "periodic")


def trunc(c: Column) -> Column:
    """Truncation toward zero that keeps NaN (``cast`` would raise in ANSI mode)."""
    return c - (c % F.lit(1.0))


def fold(c: Column, edge: Column) -> Column:
    """The legacy folding rule for one axis with edge ``L``.

    ``0 < c < L`` stays; ``c > L`` becomes ``c mod trunc(L)``; ``-L < c < 0``
    is mirrored to ``-c``; ``c <= -L`` becomes ``(-c) mod trunc(L)``;
    ``c = 0`` and ``c = L`` give 0.  NaN stays NaN.  Mirroring distorts
    geometry, which is why ``wrap(..., "periodic")`` exists.
    """
    whole = trunc(edge)
    return (
        F.when(F.isnan(c), c)
        .when((c > 0) & (c < edge), c)
        .when(c > edge, c % whole)
        .when((c < 0) & (c > -edge), -c)
        .when(c <= -edge, (-c) % whole)
        .otherwise(F.lit(0.0))
        + F.lit(0.0)
    )


def periodic(c: Column, edge: Column) -> Column:
    """Exact periodic wrapping into ``[0, L)``: ``c - L * floor(c / L)``."""
    return F.pmod(c, edge) + F.lit(0.0)


def wrap(c: Column, edge: Column, mode: str = "fold") -> Column:
    if mode == "fold":
        return fold(c, edge)
    if mode == "periodic":
        return periodic(c, edge)
    raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
