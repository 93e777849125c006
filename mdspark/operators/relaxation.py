"""Rotational relaxation: how long a residue's bond remembers its direction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdspark.session import stored

AXES = ("x", "y", "z")
PAIRS = (("N", "H"), ("C1'", "H1'"))
# The six different products of a direction's components, and how often each
# occurs among all nine.
PRODUCTS = [(a, b, 1 if a == b else 2) for i, a in enumerate(AXES) for b in AXES[i:]]
STEPS = 16


def bond_directions(rows: DataFrame, pairs: Sequence[tuple[str, str]] = PAIRS) -> DataFrame:
    """``(run_id, res_id, frame, xx, xy, ...)``: products of each bond's direction.

    ``rows`` are labelled rows, one per atom.  A residue's bond is the first of
    ``pairs`` of which it has both atoms.
    """
    name = F.trim("atom_name")
    ends = [F.min_by(a, F.when(name == n.strip(), F.col("atom_id"))).alias(f"p{i}{e}{a}") for i, pair in enumerate(pairs) for e, n in enumerate(pair) for a in AXES]
    wide = rows.groupBy("run_id", "res_id", "frame").agg(*ends)
    both = [F.col(f"p{i}0x").isNotNull() & F.col(f"p{i}1x").isNotNull() for i in range(len(pairs))]

    def along(a: str) -> Column:
        return F.coalesce(*(F.when(held, F.col(f"p{i}1{a}") - F.col(f"p{i}0{a}")) for i, held in enumerate(both)))

    bonds = wide.select("run_id", "res_id", "frame", *[along(a).alias(a) for a in AXES])
    length = sum(F.col(a) * F.col(a) for a in AXES)
    return bonds.withColumn("length", length).filter("length > 0").select(
        "run_id", "res_id", "frame", *[(F.col(a) * F.col(b) / F.col("length")).alias(a + b) for a, b, _ in PRODUCTS])


def _order(squares: Column) -> Column:
    """Mean (3 cos^2 - 1) / 2 from the mean of cos^2."""
    return (3 * squares - 1) / 2


def relaxation(directions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Correlation of each bond with itself over growing lags, and its order parameter.

    Lags are 0 to 15 frames, then 15 multiples of each power of two, so their
    number grows with the logarithm of the run.  Returns ``(run_id, res_id,
    lag, n_pairs, correlation)`` and ``(run_id, res_id, order_parameter)``.
    Frames meet by number in a join, so no task holds a bond's history.
    """
    directions = stored(directions, "directions")
    span = directions.agg(F.max("frame") - F.min("frame")).first()[0] or 0
    lags, step = set(range(min(STEPS, span + 1))), 2
    while step <= span:
        lags |= {m * step for m in range(STEPS) if m * step <= span}
        step *= 2
    key = ["run_id", "res_id", "frame"]
    ends = directions.groupBy("run_id", "res_id").agg(F.max("frame").alias("last"))
    later = directions.select(*key, *[F.col(a + b).alias(f"later_{a}{b}") for a, b, _ in PRODUCTS])
    ahead = directions.join(ends, ["run_id", "res_id"]).withColumn(
        "lag", F.explode(F.filter(F.array(*map(F.lit, sorted(lags))), lambda lag: F.col("frame") + lag <= F.col("last"))))
    met = ahead.withColumn("frame", F.col("frame") + F.col("lag")).join(later, key)
    squares = sum(n * F.col(a + b) * F.col(f"later_{a}{b}") for a, b, n in PRODUCTS)
    correlation = met.groupBy("run_id", "res_id", "lag").agg(F.count(F.lit(1)).alias("n_pairs"), _order(F.avg(squares)).alias("correlation"))
    means = directions.groupBy("run_id", "res_id").agg(*[F.avg(a + b).alias(a + b) for a, b, _ in PRODUCTS])
    order = means.select("run_id", "res_id", _order(sum(n * F.col(a + b) * F.col(a + b) for a, b, n in PRODUCTS)).alias("order_parameter"))
    return correlation, order
