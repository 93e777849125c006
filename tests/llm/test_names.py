"""Names beside personal data go, other rare words stay. All texts are made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from mdspark.llm.sanitise import personal_data, redact


def test_names_go_and_rare_words_stay(spark):
    draws = np.random.default_rng(2)

    def rare(n=7):
        return "".join(draws.choice(list("bcdfgklmnprst"), n)) + "".join(draws.choice(list("aeiou"), 2))

    common = "the letter went to an office and was read there by some people who wrote back about it on a day in spring".split()
    names, others, rows = [], [], []
    for i in range(60):
        name, word = rare().capitalize(), rare()
        names.append(name), others.append(word)
        copies = 25 if i % 20 == 0 else 1 + i % 2
        for _ in range(copies):
            text = f"{' '.join(draws.choice(common, 12))} {word} for {name} at p{i}@mail.example and {' '.join(draws.choice(common, 12))}"
            rows.append(text)
    rows += [" ".join(draws.choice(common, 30)) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    cleaned = " ".join(r[0] for r in personal_data(docs).select(redact(F.col("text"), F.col("spans"))).collect()).split()
    left = set(cleaned)
    assert sum(n in left for n in names) <= 0.1 * len(names)
    assert sum(w not in left for w in others) <= 0.1 * len(others)
    assert set(common) <= left


def test_a_name_far_from_the_address_needs_the_whole_text(spark):
    filler = "and so it went on as it does " * 10
    rows = [f"Zorblatt {filler} zor@mail.example"] + [filler] * 50
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = [[s["value"] for s in personal_data(docs, context=n).where("doc_id = 0").first()["spans"]] for n in (60, None)]
    assert found == [["zor@mail.example"], ["Zorblatt", "zor@mail.example"]]
