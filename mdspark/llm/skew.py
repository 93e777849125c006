"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one in this many of all rows is joined map-side. There
# are fewer than this many such keys, whatever the number of rows.
WIDE = 1000
# Up to this many rows, the values of all keys fit a broadcast of a few dozen MB.
FEW_ROWS = 1_000_000


def join_per_key(rows: DataFrame, values: DataFrame, on: list[str], total: int) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has one row per key.

    ``values`` tells in ``n_rows`` how many of the ``total`` rows a key holds.
    The rows of wide keys stay in the tasks that read them; only those of the
    others are shuffled by key. Both tables are read twice, so they should be
    stored or cheap. Up to ``FEW_ROWS`` rows no key needs a shuffle.
    """
    if total <= FEW_ROWS:
        return rows.join(F.broadcast(values.drop("n_rows")), on)
    wide = F.col("n_rows") * WIDE > total
    few = F.broadcast(values.where(wide).drop("n_rows"))
    many = values.where(~wide).drop("n_rows")
    return rows.join(few, on).unionByName(rows.join(F.broadcast(few.select(*on)), on, "left_anti").join(many, on))
