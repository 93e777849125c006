"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdspark.llm.skew import join_per_key
from mdspark.llm.storage import stored


def _nearest(links: DataFrame, total: int) -> DataFrame:
    """Each ``(a, b)`` with ``low``, the smallest node that ``a`` touches or is."""
    lowest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("n_rows"))
    return join_per_key(links, lowest, ["a"], total)


def connected_components(links: DataFrame) -> DataFrame:
    """Assign every linked node to the smallest node of its component.

    ``links`` has long columns ``a`` and ``b``. Returns ``node`` and ``root``,
    one row per node that has a link to another node; an empty table gives an
    empty result. Every pass links the larger neighbours of a node, then the
    smaller ones, to its smallest neighbour, so the number of links never
    grows and paths shrink exponentially.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        state = now
        both = links.union(links.select("b", "a"))
        larger = _nearest(both, 2 * now[0]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = _nearest(stored(larger.where("a > b").distinct(), "links"), now[0])
        smaller = smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = stored(smaller.where("a > b").distinct(), "links")
