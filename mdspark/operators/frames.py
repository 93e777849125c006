"""The order of a run's frames, for work across successive frames.

A long run has too many frames for one task, so frames are numbered in two
steps: within blocks of frame numbers, then by adding the sizes of the blocks
before.  Only one row per block meets the run's other blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def number_frames(frames: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(run_id, frame, rank)``: ranks count each run's frames from 0, in order.

    ``frames`` holds one row per ``(run_id, frame)``.
    """
    blocked = frames.select("run_id", "frame", F.floor(F.col("frame") / block).alias("block"))
    sizes = blocked.groupBy("run_id", "block").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.partitionBy("run_id").orderBy("block")) - F.col("size")
    within = F.row_number().over(Window.partitionBy("run_id", "block").orderBy("frame")) - 1
    return (
        blocked.withColumn("within", within)
        .join(sizes.withColumn("before", before), ["run_id", "block"])
        .select("run_id", "frame", (F.col("before") + F.col("within")).alias("rank"))
    )


def unbroken_series(present: DataFrame, key: list[str], block: int = BLOCK) -> DataFrame:
    """Longest series of successive ranks per key.

    ``present`` holds ``(*key, frame, rank)``, one row per key and rank.
    Returns ``(*key, first_rank, last_rank, first_frame, last_frame)``.  Series are found block by
    block; only those that touch the border of a block are then merged with
    their neighbours, at most two per block and key.
    """
    ends = [
        F.min("first_rank").alias("first_rank"), F.max("last_rank").alias("last_rank"),
        F.min("first_frame").alias("first_frame"), F.max("last_frame").alias("last_frame"),
    ]
    columns = [*key, "first_rank", "last_rank", "first_frame", "last_frame"]
    blocked = present.select(*key, "frame", "rank", F.floor(F.col("rank") / block).alias("block"))
    order = F.row_number().over(Window.partitionBy(*key, "block").orderBy("rank"))
    local = (
        blocked.withColumn("series", F.col("rank") - order)
        .groupBy(*key, "block", "series")
        .agg(
            F.min("rank").alias("first_rank"), F.max("rank").alias("last_rank"),
            F.min("frame").alias("first_frame"), F.max("frame").alias("last_frame"),
        )
        .select(*columns)
    )
    at_border = (F.col("first_rank") % block == 0) | (F.col("last_rank") % block == block - 1)
    run = Window.partitionBy(*key).orderBy("first_rank")
    starts = F.coalesce(F.col("first_rank") != F.lag("last_rank").over(run) + 1, F.lit(True)).cast("int")
    merged = (
        local.filter(at_border)
        .withColumn("starts", starts)
        .withColumn("series", F.sum("starts").over(run))
        .groupBy(*key, "series")
        .agg(*ends)
        .select(*columns)
    )
    return local.filter(~at_border).unionByName(merged)
