"""Counts, edited texts and known forms of private data and secrets, against plain Python on tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from mdspark.llm import queries

SPACES = "\x20\t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def texts(spark, medium):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()}


def plain_counts(text: str) -> tuple:
    words = [w for w in re.split(f"[{SPACES}]+", text) if w]
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def test_quality_counts(spark, medium, texts):
    for r in queries.judge_by_rules(spark, medium).collect():
        counts = plain_counts(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) and not (r["base_failed"] and r["kept"])


def test_edited_texts(spark, medium, texts):
    ids = sorted(texts, reverse=True)
    following = dict(zip(ids, [*ids[1:], ids[0]]))
    found = {r["doc_id"]: r for r in queries.fingerprint_documents(spark, medium).collect()}
    assert found.keys() == texts.keys()
    for i, r in found.items():
        text, cut = texts[i], len(texts[i]) // 3
        edited = text[: len(text) - cut] + texts[following[i]][:cut]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r["near_next"] == 1) == (r["fingerprint"] == found[following[i]]["fingerprint"])


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def digits_of(found: str) -> str:
    return re.sub("[^0-9]", "", found)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits_of(m[0])) <= 19 and luhn(digits_of(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits_of(m[0])) <= 15),
}
SECRETS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


@pytest.mark.parametrize("job, kinds", [(queries.find_personal_data, PERSONAL), (queries.find_secret_spans, SECRETS)])
def test_known_forms(spark, medium, texts, job, kinds):
    total, order = Counter(), list(kinds)
    for r in job(spark, medium).collect():
        text = texts[r["doc_id"]]
        spans = [(m.start(), order.index(k), m.end()) for k, (form, holds) in kinds.items() for m in re.finditer(form, text) if holds(m)]
        counts = Counter(order[k] for _, k, _ in spans)
        assert {k: r[f"n_{k}"] for k in kinds} == {k: counts[k] for k in kinds}
        written = [f"{order[k]}:{a}:{b}" for a, k, b in sorted(spans)]
        assert r["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(r["spans"].split(","))
        total += counts
    assert total.total() > 0
