"""Document fingerprints by consistent weighted sampling of word shingles.

Two fingerprints agree in each place with a probability equal to the
generalised Jaccard similarity of the texts' shingle counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdspark.llm.words import CHUNK_CHARS, chunks, hash_shingles, mix, slices

SAMPLES = 64
_SALTS = np.random.default_rng(5).integers(0, 1 << 32, (SAMPLES, 4), dtype=np.uint32)
_SMALL = np.float32(2**-32)
_LEAST = np.float32(2**-33)


def _uniform(shingles: np.ndarray, salt: np.uint32) -> np.ndarray:
    """A number in (0, 1] per shingle."""
    x = shingles ^ salt
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0xC2B2AE35)
    even = x.astype(np.float32)
    even *= _SMALL
    even += _LEAST
    return even


def fingerprints(texts: list[str | None], width: int = 5) -> np.ndarray:
    """One row of ``SAMPLES`` 16-bit values per text; null is an empty text.

    For every place, a shingle of weight w draws r and c from a gamma(2)
    distribution and b evenly, all fixed by the shingle. With
    t = floor(ln w / r + b) it scores c exp(-r (t - b + 1)); the shingle and t
    of the lowest score are the sample.

    r and b come from two exponential draws e and f as r = e + f and
    b = f / r. Then r (1 - b) is e alone, and a shingle of weight 1, for which
    t is 0, needs neither r nor b.
    """
    rows = []
    for part in chunks(texts):
        shingles, ends = hash_shingles(texts[part], width)
        sets = [np.unique(shingles[a:b], return_counts=True) for a, b in zip(ends[:-1], ends[1:])]
        terms = np.concatenate([t for t, _ in sets])
        weights = np.concatenate([w for _, w in sets])
        sizes = np.array([len(t) for t, _ in sets])
        starts = np.cumsum(sizes) - sizes
        short = (terms >> np.uint64(32)).astype(np.uint32)
        heavy = np.flatnonzero(weights > 1)
        depth = np.log(weights[heavy]).astype(np.float32)
        out = np.empty((len(sets), SAMPLES), np.uint16)
        for k, salts in enumerate(_SALTS):
            c = _uniform(short, salts[0])
            c *= _uniform(short, salts[1])
            np.log(c, out=c)
            u = _uniform(short, salts[2])
            score = np.negative(c, out=c)
            score *= u
            e, f = -np.log(u[heavy]), -np.log(_uniform(short[heavy], salts[3]))
            r = e + f + np.float32(1e-9)
            t = np.floor((depth + f) / r)
            score[heavy] *= np.exp(-r * t)
            least = np.repeat(np.minimum.reduceat(score, starts), sizes)
            # Of equal scores the smallest shingle counts, so it is written last.
            won = np.flatnonzero(score == least)[::-1]
            named = terms[won]
            if len(heavy):
                at = np.minimum(np.searchsorted(heavy, won), len(heavy) - 1)
                named = named + np.where(heavy[at] == won, t[at], 0).astype(np.uint64)
            out[np.searchsorted(starts, won, "right") - 1, k] = mix(named) >> np.uint64(48)
        rows.append(out)
    return np.concatenate(rows) if rows else np.empty((0, SAMPLES), np.uint16)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint rows in order, each with its text edited from the next row's."""
    held: list[tuple] = []

    def finish(rows: list[tuple]) -> pa.RecordBatch:
        # The last row is only the next of the one before it.
        texts = [r[1] or "" for r in rows]
        pairs = [i for i in range(len(rows) - 1) if not rows[i][2]]
        edited = [texts[i][: len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][: len(texts[i]) // 3] for i in pairs]
        own, changed = fingerprints(texts), fingerprints(edited)
        at = np.array(pairs, int)
        return pa.record_batch({
            "doc_id": pa.array([rows[i][0] for i in pairs], pa.int64()),
            "n_chars": pa.array([len(texts[i]) for i in pairs], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array([own[i].tobytes().hex() for i in pairs], pa.string()),
            "edited_fingerprint": pa.array([f.tobytes().hex() for f in changed], pa.string()),
            "near_edited": (own[at] == changed).mean(axis=1),
            "near_next": (own[at] == own[at + 1]).mean(axis=1),
        })

    size = 0
    for batch in slices(batches):
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            held.append(row)
            size += len(row[1] or "")
            if size >= CHUNK_CHARS:
                yield finish(held)
                held, size = held[-1:], len(row[1] or "")
    if len(held) > 1:
        yield finish(held)


def fingerprint_changes(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare neighbours.

    Documents stand in descending order of ``doc_id``, the first after the
    last. The edited copy has its last third replaced by the beginning of the
    next document. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (shares of equal samples).

    Null counts as an empty text. Rows without an id come last, and rows of
    one id stand in the order of their texts' hashes. An empty table gives an
    empty result.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("key"), F.col("text").cast("string").alias("text"))
    # The ids are cut into ranges. As many are made as the session shuffles into, times four for an even load.
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = own.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], 100_000)).first()[0]
    cuts = sorted(set(cuts or []))
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("key"))) if cuts else F.lit(0)
    own = own.withColumn("part", part)
    # A range ends where the next lower one begins, so that document goes to both.
    first = own.groupBy("part").agg(F.max("key").alias("key")).orderBy(F.desc("part")).collect()
    border = [(r["part"], r["key"], first[i - 1]["part"]) for i, r in enumerate(first)]
    border = docs.sparkSession.createDataFrame(border, "_part int, _key long, before int")
    placed = own.join(F.broadcast(border), (F.col("part") == F.col("_part")) & (F.col("key") == F.col("_key")), "left")
    copies = F.array(F.struct("part", F.lit(False).alias("borrowed")), F.struct(F.col("before").alias("part"), F.lit(True).alias("borrowed")))
    placed = placed.select("doc_id", "key", "text", F.inline(copies)).where("part is not null")
    ordered = placed.repartition("part").sortWithinPartitions("part", "borrowed", F.desc("key"), F.xxhash64("text"))
    return ordered.select("doc_id", "text", "borrowed").mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
