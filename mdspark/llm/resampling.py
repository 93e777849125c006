"""Draw the documents that look most like a target corpus.

Word runs fall into hash buckets. A bucket that the target uses more than the
corpus does adds to a document's weight, and one that it uses less takes away.
Random noise by document turns the highest weights into a weighted draw
without replacement.

Frequent words and word pairs come with their CRC ready, as a broadcast
vocabulary of bounded size. All others are hashed where they occur, so the
vocabulary saves time and never changes a result.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdspark.llm.storage import stored
from mdspark.llm.words import slices

HEAD = 30_000
# A worker counting frequent features holds at most this many times as many.
_COUNTED = 8
_HELD = 1 << 18
# Lower-cases A to Z; ASCII characters other than letters and digits part words.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


class _Head(dict):
    """CRC by feature; one that is not among the frequent ones is hashed directly."""

    def __missing__(self, feature: bytes) -> int:
        return crc32(feature)


def _runs(text: bytes | None, longest: int) -> Iterator[list[bytes]]:
    """Words of a text, then its pairs of words, and so on up to ``longest``."""
    words = (text or b"").translate(_WORD_BYTES).split()
    yield words
    for length in range(2, longest + 1):
        yield [b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    for batch in slices(batches):
        yield batch, batch.column(column).cast(pa.binary()).to_pylist()


def _frequent(texts: DataFrame, longest: int, size: int) -> _Head:
    """CRC of the most frequent words and pairs of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for _, own in _texts(batches, 0):
            for text in own:
                for run in _runs(text, min(longest, 2)):
                    seen.update(run)
                if len(seen) > _COUNTED * size:
                    seen = Counter(dict(heapq.nlargest(size, seen.items(), key=lambda item: item[1])))
        top = heapq.nlargest(size, seen.items(), key=lambda item: item[1])
        yield pa.record_batch({"feature": pa.array([f for f, _ in top], pa.binary()), "n": pa.array([n for _, n in top], pa.int64())})

    counted = texts.mapInArrow(count, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "feature").limit(size).collect()
    return _Head({bytes(r["feature"]): crc32(bytes(r["feature"])) for r in top})


def _totals(texts: DataFrame, head: _Head, longest: int, buckets: int) -> DataFrame:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = np.zeros(buckets, np.int64), array("L")
        for _, own in _texts(batches, 0):
            for text in own:
                for run in _runs(text, longest):
                    held.extend(map(head.__getitem__, run))
                if len(held) > _HELD:
                    total += np.bincount(np.array(held) % buckets, minlength=buckets)
                    held = array("L")
        total += np.bincount(np.array(held, np.int64) % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    return texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Thousandths by which a feature of each bucket speaks for the target.

    Both tables have ``bucket`` and ``n``, one row per bucket in use.
    """
    s, t = ({r["bucket"]: r["n"] for r in side.collect()} for side in (corpus, target))
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    return np.array([
        math.floor(1000 * math.log((t.get(b, 0) + 1) * float(all_s) / ((s.get(b, 0) + 1) * float(all_t)))) for b in range(buckets)
    ], np.int64)


def _weights(docs: DataFrame, head: _Head, gains: np.ndarray, longest: int) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in _texts(batches, 1):
            rows = np.zeros((len(own), 3), np.int64)
            for row, text in zip(rows, own):
                for length, run in enumerate(_runs(text, longest), 1):
                    row[0] += len(run) if length == 1 else 0
                    row[1] += len(run)
                    row[2] += gains[np.fromiter(map(head.__getitem__, run), np.int64, len(run)) % len(gains)].sum()
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": rows[:, 0].copy(), "n_features": rows[:, 1].copy(), "weight": rows[:, 2].copy()})

    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank``, from 1 by falling score, then rising ``doc_id``.

    Rows are dealt out by range and numbered within each range; only the
    number of rows per range reaches the driver.
    """
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    dealt = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    before, offsets = 0, []
    for part, n in sorted(dealt.groupBy("part").count().collect()):
        offsets.append((part, before))
        before += n
    starts = rows.sparkSession.createDataFrame(offsets, "part int, before long")
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return dealt.withColumn("place", place).join(F.broadcast(starts), "part").withColumn("rank", F.col("before") + F.col("place")).drop("part", "before", "place")


def resample_to_target(
    docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10,
    least_words: int = 20, seed: int = 2024, head: int = HEAD,
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw the best.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored. Features are all runs of up to ``longest`` words of
    the whole texts. ``percent`` of the documents with at least
    ``least_words`` words are drawn. ``head`` bounds the broadcast vocabulary.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` (weight and noise, in thousandths) and ``rank``, from
    1 for the highest score; null for what is not drawn. Null and empty texts
    have no feature and weight 0. Ties go to the smaller ``doc_id``, null last;
    repeated rows share their score and are drawn one by one. An empty table
    gives an empty result, and without a target rare features count more.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    wanted = target.select(F.col("text").cast("string").alias("text"))
    known = _frequent(own.select("text"), longest, head)
    gains = bucket_gains(*(_totals(texts, known, longest, buckets) for texts in (own.select("text"), wanted)), buckets)

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(_weights(own, known, gains, longest).withColumn("score", score), "weights")
    long_enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(long_enough).count() // 100
    ranked = _ranked(scored.where(long_enough)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
