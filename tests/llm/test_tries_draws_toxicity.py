"""Conversation tries, draws that resemble a target, and toxicity scores.

All texts are made up for the tests, the insults included.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mdspark.llm import conversation_trie as trie
from mdspark.llm.resampling import resample_to_target
from mdspark.llm.toxicity import learn_toxicity, score_toxicity, words_of


def plain_trie(turns: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, saved, leaves = defaultdict(list), Counter(), Counter()
    for conv in sorted(turns):
        for depth in range(len(turns[conv]) + 1):
            members[tuple(turns[conv][:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    for node, held in members.items():
        size = (len(held) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += size
            leaves[node[:depth]] += not children[node]
    rows = set()
    for node, held in members.items():
        ends = ",".join(str(c) for c in held if len(turns[c]) == len(node))
        rows.add((held[0], len(node), members[node[:-1]][0] if node else None, len(held), children[node], leaves[node], saved[node],
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("pieces", [4096, 3])
def test_trie_equals_a_plain_one(spark, monkeypatch, pieces):
    monkeypatch.setattr(trie, "LIST_IDS", pieces)
    draws, turns = np.random.default_rng(pieces), {}
    for conv in range(0, 240, 2):
        turns[conv] = [(("user", "é")[k % 2], "xyz"[draws.integers(3)] * (k + 1)) for k in range(draws.integers(1, 6))]
    for conv in range(1001, 1061):
        turns[conv] = [("user", "hello"), ("assistant", "")]
    rows = [(c, k - 1 if k else None, r or None, t or None, "x") for c, held in turns.items() for k, (r, t) in enumerate(held)]
    rows = [rows[i] for i in draws.permutation(len(rows))]
    turns[5001] = []
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    silent = spark.createDataFrame([(5001,), (2,), (None,)], "conv_id long")
    found = trie.conversation_trie(table, silent).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_trie(turns)


def test_trie_of_repeated_turns_and_of_nothing(spark):
    rows = [(1, 0, "a", "b"), (1, 0, "a", "b"), (2, 0, "a", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in trie.conversation_trie(table).collect()} == plain_trie({1: [("a", "b")] * 2, 2: [("a", "b")]})
    assert trie.conversation_trie(table.limit(0)).count() == 0


def test_draw_equals_the_formula(spark):
    draws = np.random.default_rng(3)
    words = [f"Wort{i}é" if i % 3 else f"w{i}" for i in range(60)]
    texts = {i: " ".join(draws.choice(words[: 20 + i % 40], draws.integers(0, 60))) + "-!" for i in range(150)}
    texts |= {150: None, 151: "", 152: "İß " * 3000}
    wanted = [" ".join(draws.choice(words[30:], 50)) for _ in range(5)]

    def features(text, longest):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        found = "".join(c if ord(c) > 127 or c.isalnum() else " " for c in lower).split(" ")
        found = [w for w in found if w]
        return len(found), [zlib.crc32(" ".join(found[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(found) - n + 1)]

    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, score string")
    target = spark.createDataFrame([(t,) for t in [*wanted, None]], "text string")
    for longest, head in ((1, 10), (2, 1000)):
        own = {i: features(t, longest) for i, t in texts.items()}
        s, t = (Counter(b for found in side for b in found) for side in ([f for _, f in own.values()], [features(w, longest)[1] for w in wanted]))
        gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
        want = {}
        for i, (n, found) in own.items():
            chance = (int(hashlib.sha256(f"9:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
            weight = sum(gain[b] for b in found)
            want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), n]
        best = sorted((i for i in want if want[i][3] >= 20), key=lambda i: (-want[i][2], i))
        ranks = {i: k for k, i in enumerate(best[: len(best) * 30 // 100], 1)}
        found = resample_to_target(docs, target, longest=longest, buckets=50, percent=30, seed=9, head=head).collect()
        assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in found} == {i: (*w[:3], ranks.get(i)) for i, w in want.items()}
    assert resample_to_target(docs.limit(0), target).count() == 0
    assert resample_to_target(docs, target.limit(0)).where("rank is not null").count() == len(best) // 10


INSULTS = ("blorkface", "grumpwad", "snivelrat")


def _sentences(draws, n, insult=None):
    words = [" ".join("".join(draws.choice(list("aeioustrnlm"), draws.integers(2, 9))) for _ in range(draws.integers(4, 12))) for _ in range(n)]
    if insult:
        at = draws.integers(n)
        words[at] += f" {insult}, {words[at][:5]}"
    return ". ".join(words)


def test_insults_are_found_whole_gapped_and_masked(spark):
    draws = np.random.default_rng(7)
    texts = [(i, _sentences(draws, 6, INSULTS[i % 3] if i % 5 == 0 else None), int(i % 5 == 0)) for i in range(500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    # Broken-up insults stay far from any other word; those that are nearly whole also mark their text.
    broken = ["blorkfacce", "bl.orkface", "blork-face", "blorkf4ce", "grum*pwad", "snivel_rat"]
    ordinary = model.judge(sorted({w for _, t, toxic in texts if not toxic for w in words_of(t)}))
    assert model.judge(broken).min() > np.quantile(ordinary, 0.995)
    spelled = ["blorkface", "BLORKFACE!", "blorkfacce", "g r u m p w a d", "snivelratt", "bl.orkface"]
    fresh = [(i, _sentences(draws, 5, word), 1) for i, word in enumerate(spelled)] + [(100 + i, _sentences(draws, 5), 0) for i in range(200)]
    fresh += [(500, "x" * 30_000 + "grumpwad" + "y" * 30_000, 0), (501, None, 0), (502, "", 0), (503, "...", 0)]
    scored = spark.createDataFrame(fresh, "doc_id long, text string, toxic int").select("doc_id", "toxic", score_toxicity(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert [r["doc_id"] for r in scored if r["toxic"] and r["score"] < 0.3] == []
    assert np.mean([r["score"] >= 0.3 for r in scored if not r["toxic"]]) <= 0.02


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(7, 1), (1, None)], "doc_id long, toxic int")
    assert learn_toxicity(docs, labels) is None
    assert {r[0] for r in docs.select(score_toxicity(F.col("text"), None)).collect()} == {0.0}
    one = learn_toxicity(docs, spark.createDataFrame([(1, 0), (1, 0)], "doc_id long, toxic int"))
    assert all(0 <= r[0] < 0.5 for r in docs.select(score_toxicity(F.col("text"), one)).collect())
