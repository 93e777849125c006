"""Mix sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdspark.llm.columns import word_count
from mdspark.llm.storage import stored

# Documents of one source are balanced in groups of about this many.
GROUP_ROWS = 5000
_NEAR = 1e-9


def share_targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight with no part above ``most`` times its size.

    What a full part cannot take goes to the others by weight.
    """
    targets = [0.0] * len(sizes)
    free = {i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0}
    while free:
        unit = total / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit >= most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i] if full else weights[i] * unit)
        total -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def fly(chance: np.ndarray, size: np.ndarray, draws: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1 while their sum and size-weighted sum stay put.

    Three undecided documents at a time span more than the two constraints,
    so some direction changes neither total; a random step along it decides
    at least one of them. At most two stay undecided.
    """
    chance, held = chance.astype(float).tolist(), []
    sizes = size.astype(float).tolist()
    for i, start in enumerate(chance):
        if _NEAR < start < 1 - _NEAR:
            held.append(i)
        while len(held) == 3 or (len(held) == 2 and sizes[held[0]] == sizes[held[1]]):
            if len(held) == 2 or len({sizes[j] for j in held}) == 1:
                move = [1.0, -1.0, 0.0][: len(held)]
            else:
                a, b, c = (sizes[j] for j in held)
                longest = max(abs(c - b), abs(a - c), abs(b - a))
                move = [(c - b) / longest, (a - c) / longest, (b - a) / longest]
            up = min((1 - chance[j]) / m if m > 0 else -chance[j] / m for j, m in zip(held, move) if m)
            down = min(chance[j] / m if m > 0 else (chance[j] - 1) / m for j, m in zip(held, move) if m)
            step = up if draws.random() * (up + down) < down else -down
            for j, m in zip(held, move):
                chance[j] += step * m
                if chance[j] < _NEAR or chance[j] > 1 - _NEAR:
                    chance[j] = float(round(chance[j]))
            held = [j for j in held if 0 < chance[j] < 1]
    return np.array(chance)


def land(chance: np.ndarray, size: np.ndarray, others: int = 12) -> np.ndarray:
    """Decide the last one or two documents so that both totals stay.

    A long one can miss the size total by half its words, so a few decided
    documents, from the longest to short ones, may change with it. Every
    choice that keeps the number of documents within one is tried, and the one
    that moves the size total least is taken.
    """
    left = np.flatnonzero((chance > 0) & (chance < 1))
    if not len(left):
        return chance
    settled = np.flatnonzero((chance == 0) | (chance == 1))
    settled = settled[np.argsort(-size[settled], kind="stable")]
    settled = settled[np.unique(np.geomspace(1, max(len(settled), 1), others).astype(int) - 1)] if len(settled) else settled
    open_to_change = np.concatenate([left, settled])
    choices = (np.arange(1 << len(open_to_change))[:, None] >> np.arange(len(open_to_change)) & 1).astype(float)
    moved = choices - chance[open_to_change]
    missed = np.where(np.abs(moved.sum(axis=1)) < 1, np.abs(moved @ size[open_to_change]), np.inf)
    changed = (choices != chance[open_to_change]).sum(axis=1)
    landed = chance.copy()
    landed[open_to_change] = choices[np.lexsort([changed, missed])[0]]
    return landed


def _decide(last: bool, seed: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["spread", "doc_id", "size"], ignore_index=True)
        chance, size = group["chance"].to_numpy(), group["size"].to_numpy()
        chance = fly(chance, size, np.random.default_rng([seed, len(group), int(size.sum())]))
        return group.assign(chance=land(chance, size) if last else chance)

    return run


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, most: float = 3.0, seed: int = 7
) -> DataFrame:
    """Choose how often each document enters a mix with weighted sources.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Sources in code-point order, null last, take ``weights`` in turn
    and split ``share`` of all words; none is repeated more than ``most``
    times. A source's documents are all taken the whole number of times that
    its target holds, and a balanced sample of them once more.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (of the source), ``times`` and ``taken``
    (words). Null or empty texts have size 0 and count as documents. The
    result depends on the rows alone, so reruns agree. A source without words
    is taken zero times; an empty table gives an empty result.
    """
    sized = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text").cast("string")).alias("size")), "sizes")
    # One row per source reaches the driver, never documents.
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    plan = sized.sparkSession.createDataFrame(
        [(r["source"], r["size"], t, -(-r["rows"] // GROUP_ROWS)) for r, t in zip(sources, targets)],
        "name string, source_size long, target double, groups long")
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(F.col("repeats") + _NEAR)
    left = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn("repeats", repeats).select(
        "doc_id", "source", "size", "source_size", "target", "groups", whole.alias("whole"),
        F.greatest(F.col("repeats") - whole, F.lit(0.0)).alias("chance"), F.xxhash64("doc_id", "size").alias("spread"))

    # Every pass leaves at most two undecided documents per group, and groups
    # merge until each source is one.
    decided = []
    groups = max((-(-r["rows"] // GROUP_ROWS) for r in sources), default=1)
    while True:
        last = groups <= 1
        flown = stored(
            left.withColumn("group", F.pmod("spread", F.greatest("groups", F.lit(1))))
            .groupBy("source", "group").applyInPandas(_decide(last, seed), left.schema.add("group", "long")).drop("group"),
            "mix")
        if last:
            decided.append(flown)
            break
        settled = F.col("chance").isin(0.0, 1.0)
        decided.append(flown.where(settled))
        left = flown.where(~settled).withColumn("groups", F.ceil(2 * F.col("groups") / GROUP_ROWS))
        groups = -(-2 * groups // GROUP_ROWS)
    chosen = decided[0]
    for more in decided[1:]:
        chosen = chosen.unionByName(more)
    times = (F.col("whole") + F.col("chance")).cast("long")
    return chosen.select("doc_id", "source", "size", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken"))
