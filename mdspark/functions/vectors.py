"""Three-dimensional vector algebra on Column triples.

A point is a tuple ``(x, y, z)`` of Columns.  Everything here builds native
Spark expressions, so geometry stays inside whole-stage code generation.
Division goes through ``try_divide`` because ANSI mode raises on a zero
divisor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Vec = tuple[Column, Column, Column]


def point(prefix: str = "") -> Vec:
    """Columns ``<prefix>x``, ``<prefix>y``, ``<prefix>z``."""
    return (F.col(f"{prefix}x"), F.col(f"{prefix}y"), F.col(f"{prefix}z"))


def fields(struct_col: str | Column) -> Vec:
    """The x, y, z fields of a struct column."""
    c = F.col(struct_col) if isinstance(struct_col, str) else struct_col
    return (c.getField("x"), c.getField("y"), c.getField("z"))


def sub(a: Vec, b: Vec) -> Vec:
    return (a[0] - b[0], a[1] - b[1], a[2] - b[2])


def dot(a: Vec, b: Vec) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def cross(a: Vec, b: Vec) -> Vec:
    return (
        a[1] * b[2] - a[2] * b[1],
        a[2] * b[0] - a[0] * b[2],
        a[0] * b[1] - a[1] * b[0],
    )


def norm(a: Vec) -> Column:
    return F.sqrt(dot(a, a))


def distance(a: Vec, b: Vec) -> Column:
    """Euclidean distance; null if a coordinate is null, NaN if one is NaN."""
    return norm(sub(a, b))


def is_finite(*cols: Column) -> Column:
    """True when every column is non-null and neither NaN nor infinite."""
    cond = None
    for c in cols:
        ok = c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
        cond = ok if cond is None else cond & ok
    return cond


def all_finite(points: Sequence[Vec]) -> Column:
    return is_finite(*[c for p in points for c in p])


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Clamp without turning a null into a bound (``least(1, NULL)`` is 1)."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def vertex_angle(a: Vec, b: Vec, c: Vec, unit: str = "degrees") -> Column:
    """Angle ABC at vertex b: ``acos(BA.BC / (|BA| |BC|))``.

    Null when a point is missing or NaN, or when a side has zero length.
    """
    if unit not in ("degrees", "radians"):
        raise ValueError(f"unit must be 'degrees' or 'radians', not {unit!r}")
    ba, bc = sub(a, b), sub(c, b)
    denom = norm(ba) * norm(bc)
    cosine = clamp(F.try_divide(dot(ba, bc), denom), -1.0, 1.0)
    rad = F.acos(cosine)
    value = F.degrees(rad) if unit == "degrees" else rad
    return F.when(all_finite([a, b, c]) & (denom > 0), value)


def torsion(a: Vec, b: Vec, c: Vec, d: Vec) -> Column:
    """Signed dihedral angle A-B-C-D in degrees, IUPAC sign, in (-180, 180].

    ``degrees(atan2(|b2| b1.(b2 x b3), (b1 x b2).(b2 x b3)))`` with
    ``b1 = B-A``, ``b2 = C-B``, ``b3 = D-C``.  Null when a point is missing
    or NaN, or when the angle is undefined (collinear or coincident points).
    """
    b1, b2, b3 = sub(b, a), sub(c, b), sub(d, c)
    n12, n23 = cross(b1, b2), cross(b2, b3)
    y = norm(b2) * dot(b1, n23)
    x = dot(n12, n23)
    deg = F.degrees(F.atan2(y, x))
    deg = F.when(deg == -180.0, F.lit(180.0)).otherwise(deg) + F.lit(0.0)
    return F.when(all_finite([a, b, c, d]) & ~((x == 0) & (y == 0)), deg)
