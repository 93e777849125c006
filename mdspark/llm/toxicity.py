"""Toxicity classifier: a support vector machine on gapped letter sequences.

Two words are alike if they share many sequences of four letters, in order but
with up to two other characters between them. So an insult stays recognisable
with a letter put in, masked or left out. The machine compares words with a
fixed set of landmark words (a Nyström map) and learns from labelled sentences.
A text's score comes from its most insulting words.

Each landmark's part in the result is fixed after training, so the whole
machine folds into one table of weights by letter sequence, and a new word
costs one look-up for each of its sequences.
"""

from __future__ import annotations

import heapq
import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdspark.llm.storage import stored
from mdspark.llm.words import slices

LANDMARKS = 400
WORDS = 60_000
_LETTERS = 4
_BETWEEN = 2
_DECAY = 0.5
# Longer words are read in overlapping parts of this many characters.
_LONGEST = 24
_BITS = 20
_WIDTH = _LONGEST + _LETTERS + _BETWEEN
_STEPS = [
    np.cumsum((0, *steps)) for steps in itertools.product(range(1, _BETWEEN + 2), repeat=_LETTERS - 1) if sum(steps) < _LETTERS + _BETWEEN
]
_WEIGHTS = np.array([_DECAY ** (steps[-1] - _LETTERS + 1) for steps in _STEPS])
_CACHED = 400_000
_BATCH = 4000
_SENTENCE = re.compile(r"[.!?\n]+")
_SPELLED = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\S)")
_EDGES = ".,;:!?\"'()[]{}|*$%&#-<>"


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words without outer punctuation.

    Letters set apart by single spaces also count as one word.
    """
    text = (text or "").lower()
    found = {word.strip(_EDGES) for word in text.split()}
    found.update(word.replace(" ", "") for word in _SPELLED.findall(text))
    for word in [word for word in found if len(word) > _LONGEST]:
        found.remove(word)
        found.update(word[i : i + _LONGEST] for i in range(0, len(word) - _LONGEST // 2, _LONGEST // 2))
    found.discard("")
    return found


def _sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter sequences of each word, -1 for none, and their weights.

    Weights are scaled to the word's length, so long words count no more.
    """
    framed = "".join(f"^{word}$".ljust(_WIDTH, "\0") for word in words)
    codes = np.frombuffer(framed.encode("utf-32-le", "replace"), np.uint32).reshape(len(words), _WIDTH)
    keys = np.empty((len(words), len(_STEPS), _LONGEST), np.int32)
    for i, steps in enumerate(_STEPS):
        held = np.zeros((len(words), _LONGEST), np.uint32)
        for step in steps:
            held = (held ^ codes[:, step : step + _LONGEST]) * np.uint32(0x9E3779B1)
            held ^= held >> np.uint32(15)
        keys[:, i] = np.where(codes[:, steps[-1] : steps[-1] + _LONGEST] > 0, held >> np.uint32(32 - _BITS), -1)
    weights = (keys >= 0) * _WEIGHTS[None, :, None]
    size = np.sqrt((weights**2).sum(axis=(1, 2), keepdims=True))
    return keys.reshape(len(words), -1), (weights / np.maximum(size, 1e-9)).reshape(len(words), -1)


def _parts(words: list[str]) -> Iterator[list[str]]:
    for start in range(0, len(words), _BATCH):
        yield words[start : start + _BATCH]


class _Landmarks:
    """Similarity of any word to each landmark, by the sequences they share."""

    def __init__(self, words: list[str]) -> None:
        keys, weights = _sequences(words)
        row, column = np.nonzero(keys >= 0)
        order = np.argsort(keys[row, column], kind="stable")
        self.size = len(words)
        self.key, self.owner, self.weight = keys[row, column][order], row[order], weights[row, column][order]
        self.first = np.searchsorted(self.key, np.arange((1 << _BITS) + 1))

    def similarity(self, words: list[str]) -> np.ndarray:
        out = [np.zeros((0, self.size), np.float32)]
        for part in _parts(words):
            keys, weights = _sequences(part)
            times = np.where(keys >= 0, self.first[keys + 1] - self.first[keys], 0)
            row, column = np.nonzero(times)
            times = times[row, column]
            ends = np.cumsum(times)
            at = np.repeat(self.first[keys[row, column]] - ends + times, times) + np.arange(times.sum())
            pair = np.repeat(row, times) * self.size + self.owner[at]
            shared = np.bincount(pair, np.repeat(weights[row, column], times) * self.weight[at], len(part) * self.size)
            out.append(shared.reshape(len(part), self.size).astype(np.float32))
        return np.concatenate(out)

    def table(self, shares: np.ndarray) -> np.ndarray:
        """Weight of every letter sequence, from each landmark's share in the result."""
        return np.bincount(self.key, self.weight * shares[self.owner], 1 << _BITS).astype(np.float32)


def _separate(inputs: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps.

    Each row stands for as many sentences as ``toxic`` and ``clean`` say.
    """
    weights = np.zeros(inputs.shape[1])
    for _ in range(40):
        margin = inputs @ weights
        pull, push = np.where(margin < 1, toxic, 0), np.where(margin > -1, clean, 0)
        curve = np.eye(len(weights))
        for start in range(0, len(inputs), _BATCH):
            part = inputs[start : start + _BATCH].astype(float)
            curve += part.T @ (part * (pull + push)[start : start + _BATCH, None])
        before, weights = weights, np.linalg.solve(curve, inputs.T @ (pull - push))
        if np.abs(weights - before).max() < 1e-6:
            break
    return weights


def _bent(evidence: np.ndarray) -> np.ndarray:
    return np.column_stack([evidence, evidence[:, :3] ** 2, np.ones(len(evidence))])


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on a text's strongest words."""
    inputs, weights = _bent(evidence), np.zeros(evidence.shape[1] + 4)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(curve, inputs.T @ (toxic - chance) - 0.1 * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by letter sequence, and how a text's words make its score."""

    table: np.ndarray
    shift: float
    calibration: np.ndarray

    def judge(self, words: list[str]) -> np.ndarray:
        """How insulting each word is; above 0 is likelier in toxic sentences."""
        out = [np.zeros(0)]
        for part in _parts(words):
            keys, weights = _sequences(part)
            out.append((self.table[keys] * weights).sum(axis=1) + self.shift)
        return np.concatenate(out)

    def evidence(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        """The three most insulting words' values, and the number of words.

        ``known`` keeps values between calls.
        """
        out = np.full((len(texts), 4), self.shift)
        for row, text in zip(out, texts):
            words = words_of(text)
            new = [word for word in words if word not in known]
            if len(known) + len(new) > _CACHED:
                known.clear()
                new = list(words)
            known.update(zip(new, self.judge(new).tolist()))
            top = heapq.nlargest(3, map(known.__getitem__, words))
            row[: len(top)] = top
            row[3] = np.log1p(len(words))
        return out

    def score(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(_bent(self.evidence(texts, known)) @ self.calibration, -30, 30)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean sentences each word occurs."""
    for batch in slices(batches):
        counts = {0: Counter(), 1: Counter()}
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for sentence in set(_SENTENCE.split(text or "")):
                counts[label].update(words_of(sentence))
        words = list(counts[0] | counts[1])
        yield pa.record_batch({
            "word": pa.array(words, pa.string()), "toxic": pa.array([counts[1][w] for w in words], pa.int64()),
            "clean": pa.array([counts[0][w] for w in words], pa.int64())})


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, documents: int = 20_000, words: int = WORDS, landmarks: int = LANDMARKS
) -> ToxicityModel | None:
    """Train on the sentences of about ``documents`` labelled whole texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; other rows teach nothing, and of repeated ones one
    counts). Texts are chosen by a hash of the id, and a sentence has the label
    of its text. The machine learns from the ``words`` most frequent words.
    Half of the landmarks are the words most typical of toxic sentences, half
    the most frequent ones. Returns None if no labelled text has a word.
    """
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    share = documents / max(known.count(), 1)
    known = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 20)) < share * (1 << 20)).groupBy("labelled").agg(F.max("toxic").alias("toxic"))
    # The sample is bounded by ``documents``, so its ids fit a broadcast.
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), F.col("doc_id") == F.col("labelled"))
    sample = stored(sample.select("toxic", "text"), "sentences")

    counted = sample.mapInArrow(_count_words, "word string, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    top = counted.orderBy(F.desc(F.col("toxic") + F.col("clean")), F.xxhash64("word"), "word").limit(words).toPandas()
    if top.empty:
        return None
    toxic, clean = top["toxic"].to_numpy(float), top["clean"].to_numpy(float)
    expected = toxic.sum() / (toxic + clean).sum() * (toxic + clean)
    typical = np.argsort((expected - toxic) / np.sqrt(expected + 1), kind="stable")[: landmarks // 2]
    chosen = np.union1d(typical, np.arange(min(landmarks // 2, len(top))))
    marks = _Landmarks(top["word"].iloc[chosen].tolist())
    spread, axes = np.linalg.eigh(marks.similarity(top["word"].iloc[chosen].tolist()).astype(float))
    kept = spread > 1e-3 * max(spread[-1], 1e-9)
    whiten = np.column_stack([axes[:, kept] / np.sqrt(spread[kept])])
    inputs = marks.similarity(top["word"].tolist()) @ whiten.astype(np.float32)
    inputs = np.column_stack([inputs, np.ones(len(inputs), np.float32)])
    # Toxic sentences are few and hold clean words too; they count three times.
    weights = _separate(inputs, 0.3 * toxic, 0.1 * clean)
    model = ToxicityModel(marks.table(whiten @ weights[:-1]), float(weights[-1]), np.zeros(0))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, float] = {}
        for batch in slices(batches):
            found = model.evidence(batch.column(1).to_pylist(), seen)
            yield pa.record_batch({"toxic": batch.column(0), **{f"e{i}": found[:, i].copy() for i in range(4)}})

    rows = sample.mapInArrow(weigh, "toxic int, e0 double, e1 double, e2 double, e3 double").toPandas().sort_values(["toxic", "e0", "e1", "e2", "e3"])
    calibration = _calibrate(rows[["e0", "e1", "e2", "e3"]].to_numpy(), rows["toxic"].to_numpy(float))
    return ToxicityModel(model.table, model.shift, calibration)


def score_toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """Probability that each whole text is toxic; null counts as empty.

    Without a model every score is 0.
    """
    if model is None:
        return F.lit(0.0)
    known: dict[str, float] = {}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist(), known), dtype=float)

    return score(text.cast("string"))
