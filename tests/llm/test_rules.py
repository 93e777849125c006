"""Quality rules from few labels. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from mdspark.llm.rules import judge_quality


def test_planted_rules_are_found_from_few_labels(spark):
    draws, rows = np.random.default_rng(1), []
    for i in range(240):
        words = ["".join(draws.choice(list("abcdefghij"), draws.integers(2, 9))) for _ in range(80)]
        bad = i % 6 == 0
        if bad and i % 12:
            words = [w + "#$" for w in words]
        elif bad:
            words = [w.upper() for w in words]
        rows.append((i, " ".join(words), 1 - int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = judge_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality")).join(docs.select("doc_id", "quality"), "doc_id")
    kept = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] <= 0.05 and kept[1] >= 0.98
    assert judged.where("quality = 0").select("rule").distinct().count() >= 2


def test_small_tables_give_rules(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels"))
    judged = judge_quality(docs, labels).join(labels, "doc_id").where("not base_failed")
    kept = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] <= 0.25 and kept[1] >= 0.97
