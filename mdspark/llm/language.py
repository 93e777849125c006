"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mdspark.llm.words import slices

UNKNOWN = "und"
_BITS = 21
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def count_ngrams(text: str | None, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The letter n-grams of a text, up to ``longest`` (3 at most), and their counts.

    Letters are lower-cased and everything between them is one space, so
    n-grams also mark where words begin and end. An n-gram is an integer of 21
    bits per character.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.where(letter, codes, _SPACE)
    kept = np.concatenate([[_SPACE], codes[letter | np.concatenate([[False], letter[:-1]])], [_SPACE]])
    grams, key = [kept[kept != _SPACE]], kept
    for n in range(2, longest + 1):
        key = (key[:-1] << _BITS) | kept[n - 1 :]
        grams.append(key)
    return np.unique(np.concatenate(grams), return_counts=True)


def _top(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, ties by their characters."""
    if len(grams) > size:
        least = np.partition(counts, -size)[-size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:size]


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks of each language's most frequent n-grams."""

    languages: tuple[str, ...]
    grams: np.ndarray  # sorted
    ranks: np.ndarray  # one row per n-gram, one column per language
    size: int

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest out-of-place distance, and a score.

        The score compares the distances of the two closest languages: 0.5 is
        a tie, and 1 a perfect match. A text without letters is ``und`` with
        score 0, as is every text where no language was learned.
        """
        own = _top(*count_ngrams(text), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        places = np.abs(self.ranks[at] - np.arange(len(own))[:, None])
        apart = np.where((self.grams[at] == own)[:, None] & (self.ranks[at] < self.size), places, self.size).sum(axis=0)
        best = int(apart.argmin())
        second = np.delete(apart, best).min(initial=self.size * len(own)) if len(apart) > 1 else self.size * len(own)
        return self.languages[best], float(second / max(apart[best] + second, 1))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        held: dict[str, list] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            held.setdefault(language, []).append(count_ngrams(text))
        for language, found in held.items():
            grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)
            yield pa.record_batch({"lang": pa.array([language] * len(grams), pa.string()), "gram": grams, "n": counts})


def learn_profiles(labelled: DataFrame, size: int = 300, documents: int = 2000) -> LanguageProfiles:
    """Learn a profile for every language in ``labelled``.

    ``labelled`` needs ``doc_id``, ``text`` and ``lang``; rows with a null in
    ``lang`` or ``doc_id`` teach nothing. Of each language about
    ``documents`` whole texts are read, chosen by a hash of the id.
    """
    known = labelled.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).dropna(subset=["doc_id", "lang"])
    # One row per language.
    totals = known.groupBy("lang").agg((documents / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    counts = (
        known.join(F.broadcast(totals), "lang").where(drawn).select("lang", "text")
        .mapInArrow(_count_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size).collect()
    languages = tuple(sorted({r["lang"] for r in top}))
    grams = np.unique(np.array([r["gram"] for r in top], np.int64))
    ranks = np.full((len(grams), len(languages)), size, np.int64)
    for r in top:
        ranks[np.searchsorted(grams, r["gram"]), languages.index(r["lang"])] = r["rank"]
    return LanguageProfiles(languages, grams, ranks, size)


def identify_language(text: Column, profiles: LanguageProfiles) -> Column:
    """Struct column of ``lang_pred`` and ``score`` for every whole text."""

    @F.pandas_udf("lang_pred string, score double")
    def closest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.closest(t) for t in texts], columns=["lang_pred", "score"])

    return closest(text.cast("string"))
