"""The similarity join where ids repeat and where families chain together.

All texts are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

from mdspark.llm import jaccard_join, skew
from mdspark.llm.components import connected_components
from mdspark.llm.jaccard_join import similar_documents


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_an_id_with_two_texts_loses_no_link(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = similar_documents(_docs(spark, [(1, one), (1, two), (2, one + " more"), (3, two + " more"), (4, two.upper())])).collect()
    found = Counter((r["doc_id"], r["class_id"], r["n_links"]) for r in rows)
    assert found == Counter([(1, 1, 1), (1, 1, 2), (2, 1, 1), (3, 1, 2), (4, 1, 2)])


def test_only_blocks_that_a_band_ties_together_meet(spark):
    # A chain: each text agrees on one band with the next. A second family is one block.
    members = spark.range(1100).selectExpr(
        "id as node", "if(id < 1000, 0L, 1000L) as family", "if(id < 1000, 100, 1) as blocks", "if(id < 1000, int(id div 10), 0) as block")
    shared = spark.range(999).selectExpr("id as bucket", "explode(array(id, id + 1)) as node")
    pairs = jaccard_join._block_pairs(members, shared).collect()
    want = {(0, i, i) for i in range(100)} | {(0, i, i + 1) for i in range(99)} | {(1000, 0, 0)}
    assert {(r["family"], r["one"], r["other"]) for r in pairs} == want
    assert sorted((r["family"], r["block"], r["one"]) for r in pairs if r["one"] != r["other"]) == sorted((0, b, i) for i in range(99) for b in (i, i + 1))


def test_chained_families_lose_no_link(spark, monkeypatch):
    """Clusters of near copies in a chain, each turning into the next step by step."""
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 32)
    draws, rows = np.random.default_rng(4), []
    words = [[f"c{c}w{i}" for i in range(100)] for c in range(13)]
    for c in range(12):
        for _ in range(10):
            own = list(words[c])
            own[draws.integers(100)] = f"x{draws.integers(1 << 40)}"
            rows.append(own)
        rows += [words[c][k:] + words[c + 1][:k] for k in range(5, 100, 5)]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in rows]
    want = [sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = {r["doc_id"]: r["n_links"] for r in similar_documents(_docs(spark, [(i, " ".join(w)) for i, w in enumerate(rows)])).collect()}
    assert sum(found.values()) >= 0.99 * sum(want) and all(found[i] <= n for i, n in enumerate(want))


def test_wide_keys_join_like_others(spark, monkeypatch):
    monkeypatch.setattr(skew, "FEW_ROWS", 0)
    monkeypatch.setattr(skew, "WIDE", 4)
    rows = spark.range(100).selectExpr("if(id < 60, 0L, id) as key", "id")
    values = rows.groupBy("key").count().withColumnRenamed("count", "n_rows").selectExpr("key", "key * 2 as twice", "n_rows").where("key <> 99")
    found = sorted(tuple(r) for r in skew.join_per_key(rows, values, ["key"], 100).select("id", "key", "twice").collect())
    assert found == [(i, i * (i >= 60), 2 * i * (i >= 60)) for i in range(99)]
    assert dict(connected_components(spark.createDataFrame([(i, i + 1) for i in range(9)], "a long, b long")).collect()) == dict.fromkeys(range(10), 0)


def test_recall_against_all_pairs_on_tables(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    texts = {r["doc_id"]: jaccard_join.hash_shingles([r["text"]])[0] for r in docs.collect()}
    ids, sets = list(texts), [np.unique(s) for s in texts.values()]
    owner = {}
    for i, own in enumerate(sets):
        for shingle in own.tolist():
            owner.setdefault(shingle, []).append(i)
    common = Counter((a, b) for held in owner.values() if 1 < len(held) for k, a in enumerate(held) for b in held[k + 1 :])
    links = Counter(i for (a, b), n in common.items() if n >= 0.8 * (len(sets[a]) + len(sets[b]) - n) for i in (a, b))
    found = {r["doc_id"]: r["n_links"] for r in similar_documents(docs).collect()}
    assert sum(links.values()) and sum(found.values()) >= 0.99 * sum(links.values())
    assert all(found[ids[i]] <= links[i] for i in range(len(ids)))
