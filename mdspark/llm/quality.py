"""Quality classifier: random-indexing word vectors and a small network.

A word's vector is the sum of fixed random vectors of the words around it. A
document is the mean of its words' vectors, and a two-layer network turns that
into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdspark.llm.storage import stored
from mdspark.llm.words import chunks, mix

WORDS = 2048
DIMENSIONS = 64
HIDDEN = 32
_REACH = 2
_CODE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
# 0 white space, 1 letters and digits, 2 other ASCII characters
_CLASS = np.array([1 if c >= 128 or chr(c).isalnum() else 0 if chr(c).isspace() or c < 32 else 2 for c in range(256)])
_CAPITAL = np.array([65 <= c <= 90 for c in range(256)])
_DIGIT = np.array([48 <= c <= 57 for c in range(256)])
# Words outside the vocabulary share a vector with others of their shape, and
# a word that repeats the one before it is a word of its own.
_SHAPES = 6
_REPEATED = np.uint64(1)


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and shape of every run of letters or symbols, and where each text begins."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)
    begins = np.cumsum([1, *(len(r) + 1 for r in raw)])
    kind = _CLASS[data]
    edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    first, last = edges[:-1], edges[1:]
    spoken = kind[first] > 0 if len(first) else np.zeros(0, bool)
    first, last = first[spoken], last[spoken]

    def over(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[values.dtype.type(0)], np.cumsum(values)])
        return sums[last] - sums[first]

    length = last - first
    # The sum of a word's character codes and of their products with the place in it.
    plain = over(_CODE[data])
    placed = over(_CODE[data] * np.arange(len(data), dtype=np.uint64)) - plain * first.astype(np.uint64)
    hashes = mix(plain * _BASE + placed)
    capitals, digits = over(_CAPITAL[data].astype(np.int64)), over(_DIGIT[data].astype(np.int64))
    shape = np.select(
        [kind[first] == 2, digits * 2 > length, (capitals == length) & (length > 1), length > 12, capitals > 0], [0, 1, 2, 3, 4], 5)
    offsets = np.searchsorted(first, begins)
    repeated = np.zeros(len(hashes), bool)
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (kind[first][1:] == 1)
    repeated[offsets[:-1][offsets[:-1] < len(hashes)]] = False
    hashes[repeated] = _REPEATED
    return hashes, shape, offsets


def _numbers(hashes: np.ndarray, shapes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, len(vocabulary) + shapes)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and network; ``score`` needs nothing else."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def pooled(self, texts: list[str | None]) -> np.ndarray:
        """Mean word vector of every text; zeros for a text without words."""
        out = np.zeros((len(texts), self.vectors.shape[1]), np.float32)
        size = len(self.vectors)
        for part in chunks(texts):
            for start in range(part.start, part.stop, 256):
                own = texts[start : min(start + 256, part.stop)]
                hashes, shapes, offsets = _tokens(own)
                counts = np.diff(offsets)
                keys = np.repeat(np.arange(len(own)), counts) * size + _numbers(hashes, shapes, self.vocabulary)
                table = np.bincount(keys, minlength=len(own) * size).reshape(len(own), size).astype(np.float32)
                out[start : start + len(own)] = table @ self.vectors / np.maximum(counts, 1)[:, None]
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.maximum(pooled @ a + b, 0) @ c + d

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Calibrated probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.logits(self.pooled(texts)) / self.temperature, -30, 30)))


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def train_network(inputs: np.ndarray, labels: np.ndarray, steps: int = 1500, seed: int = 3) -> tuple[tuple[np.ndarray, ...], float]:
    """Fit two layers by Adam on four fifths of the rows, and the temperature on the rest."""
    draws = np.random.default_rng(seed)
    order = draws.permutation(len(inputs))
    kept = max(1, len(order) // 5)
    held, used = order[:kept], order[kept:] if len(order) > kept else order
    mean, scale = inputs[used].mean(axis=0), inputs[used].std(axis=0) + 1e-6
    x, y = (inputs - mean) / scale, labels.astype(float)
    width = inputs.shape[1]
    layers = [draws.normal(0, (2 / width) ** 0.5, (width, HIDDEN)), np.zeros(HIDDEN), draws.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        rows = draws.choice(used, min(256, len(used)))
        hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - y[rows]) / len(rows)
        back = np.outer(error, layers[2]) * (hidden > 0)
        slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            layers[i] = layers[i] - 0.005 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    logits = np.maximum(x[held] @ layers[0] + layers[1], 0) @ layers[2] + layers[3]
    choices = np.geomspace(0.25, 8, 60)
    temperature = float(choices[np.argmin([_loss(logits / t, y[held]) for t in choices])])
    # Fold the scaling of the inputs into the first layer.
    return (layers[0] / scale[:, None], layers[1] - mean / scale @ layers[0], layers[2], layers[3]), temperature


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = 20_000) -> QualityModel | None:
    """Train on about ``documents`` labelled whole texts, chosen by a hash of the id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1; other rows teach nothing). Returns None if no
    labelled text is found.
    """
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("quality"))
    share = documents / max(known.count(), 1)
    known = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["labelled"])
    # The sample is bounded by ``documents``, so its ids fit a broadcast.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select("quality", "text"), "sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in chunks(texts):
                words, n = np.unique(_tokens(texts[part])[0], return_counts=True)
                yield pa.record_batch({"word": words.view(np.int64), "n": n.astype(np.int64)})

    counted = sample.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word").limit(WORDS).collect()
    if not top:
        return None
    vocabulary = np.sort(np.array([r["word"] for r in top], np.int64).view(np.uint64))
    size = len(vocabulary) + _SHAPES
    draws = np.random.default_rng(17)
    index = draws.choice([-1.0, 0.0, 1.0], (size, DIMENSIONS), p=[0.05, 0.9, 0.05]).astype(np.float32)

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, DIMENSIONS), np.float64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in chunks(texts):
                hashes, shapes, offsets = _tokens(texts[part])
                numbers = _numbers(hashes, shapes, vocabulary)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                for reach in range(1, _REACH + 1):
                    a, b = numbers[:-reach], numbers[reach:]
                    same = owner[:-reach] == owner[reach:]
                    pairs, n = np.unique(a[same] * size + b[same], return_counts=True)
                    left, right = pairs // size, pairs % size
                    for one, other in ((left, right), (right, left)):
                        order = np.argsort(one, kind="stable")
                        one, other, times = one[order], other[order], n[order]
                        starts = np.flatnonzero(np.concatenate([[True], one[1:] != one[:-1]])) if len(one) else []
                        if len(one):
                            total[one[starts]] += np.add.reduceat(index[other] * times[:, None], starts)
        yield pa.record_batch({"sums": pa.array([total.tobytes()], pa.binary())})

    # One fixed-size matrix per task over the bounded sample.
    sums = sample.select("text").coalesce(16).mapInArrow(surround, "sums binary").collect()
    vectors = sum(np.frombuffer(r["sums"], np.float64).reshape(size, DIMENSIONS) for r in sums)
    # A little of its own random vector keeps words with like surroundings apart.
    vectors = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9) + 0.2 * index
    untrained = QualityModel(vocabulary, vectors.astype(np.float32), (), 1.0)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = untrained.pooled(batch.column(1).to_pylist())
            yield pa.record_batch({"quality": batch.column(0), "pooled": pa.array([p.tobytes() for p in pooled], pa.binary())})

    rows = sample.mapInArrow(pool, "quality int, pooled binary").toPandas()
    rows = rows.sort_values(["quality", "pooled"], ignore_index=True)
    inputs = np.frombuffer(b"".join(rows["pooled"]), np.float32).reshape(-1, DIMENSIONS).astype(float)
    layers, temperature = train_network(inputs, rows["quality"].to_numpy())
    return QualityModel(vocabulary, untrained.vectors, layers, temperature)


def score_quality(text: Column, model: QualityModel | None) -> Column:
    """Probability that each whole text is of high quality; null counts as empty.

    Without a model every score is 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()), dtype=float)

    return score(text.cast("string"))
