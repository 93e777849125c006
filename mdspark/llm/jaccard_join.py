"""Join documents whose word shingles overlap: MinHash banding, then exact check.

Documents with equal word sequences are one text. The texts' MinHash values
are cut into bands; texts that agree on a whole band become candidates, and
every candidate pair is verified on its full shingle sets. Verification
compares blocks of texts, and only blocks that some band ties together.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdspark.llm.components import connected_components
from mdspark.llm.skew import join_per_key
from mdspark.llm.storage import stored
from mdspark.llm.words import chunks, hash_shingles, hash_words, mix, slices

# One verification task compares two blocks of at most about this many texts
# and shingles each.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 1 << 20
_COLUMNS = 2048


def choose_bands(similarity: float, recall: float, max_hashes: int = 256) -> tuple[int, int]:
    """Bands and rows that find pairs at ``similarity`` with at least ``recall``.

    Among the choices within ``max_hashes`` it takes the longest bands, which
    admit the fewest dissimilar candidates.
    """
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        missed = 1 - similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log(missed)) if missed > 0 else 1
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def _sign(width: int, bands: int, rows: int):
    draws = np.random.default_rng(71)
    salt = draws.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    odd = draws.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for part in chunks(texts):
                own = texts[part]
                shingles, ends = hash_shingles(own, width)
                words, begins = hash_words(own)
                keys = np.frombuffer(b"".join(
                    hashlib.blake2b(
                        words[a:b].tobytes() if b > a else (text or "").encode("utf-8", "replace"),
                        digest_size=16, person=b"words" if b > a else b"text",
                    ).digest()
                    for text, a, b in zip(own, begins[:-1], begins[1:])
                ), np.int64).reshape(-1, 2)
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                buckets = np.empty((len(own), bands), np.uint64)
                for band in range(bands):
                    held = np.full(len(own), band + 1, np.uint64)
                    for k in range(band * rows, band * rows + rows):
                        held = mix(held * np.uint64(31) + np.minimum.reduceat((short ^ salt[k]) * odd[k], ends[:-1]))
                    buckets[:, band] = held
                flat = pa.array(buckets.view(np.int64).ravel())
                yield pa.record_batch({
                    "doc_id": ids[part.start : part.stop],
                    "content": batch.column(2)[part.start : part.stop],
                    "key_1": keys[:, 0].copy(),
                    "key_2": keys[:, 1].copy(),
                    "n_shingles": np.diff(ends),
                    "buckets": pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * bands, flat),
                })

    return run


def _overlaps(texts: list[str], left: np.ndarray, right: np.ndarray, width: int, similarity: float) -> np.ndarray:
    """Which texts of ``left`` (rows) and ``right`` (columns) reach ``similarity``."""
    sets = []
    for part in chunks(texts):
        shingles, ends = hash_shingles(texts[part], width)
        sets += [np.unique(shingles[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        block = np.zeros((len(sets), _COLUMNS), np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        common += block[left] @ block[right].T
    either = sizes[left][:, None] + sizes[right][None, :] - common
    return common >= similarity * either - 1e-6


def _verify(width: int, similarity: float):
    def run(table: pa.Table) -> pa.Table:
        every = sorted(zip(*(table[c].to_pylist() for c in ("node", "block", "copies", "text"))), key=lambda r: r[0])
        rows = [r for i, r in enumerate(every) if i == 0 or r[0] != every[i - 1][0]]
        ids, block, copies = (np.array([r[i] for r in rows]) for i in range(3))
        texts = [r[3] for r in rows]
        one, other = table["one"][0].as_py(), table["other"][0].as_py()
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == other)
        linked = _overlaps(texts, left, right, width, similarity)
        if one == other:
            np.fill_diagonal(linked, False)
        found = np.zeros(len(ids), np.int64)
        found[left] += linked @ copies[right]
        if one != other:
            found[right] += linked.T @ copies[left]
        root = np.arange(len(ids))
        while True:
            before = root.copy()
            for a, b, m in ((left, right, linked), (right, left, linked.T)):
                near = np.where(m, root[b][None, :], len(ids)).min(axis=1, initial=len(ids))
                root[a] = np.minimum(root[a], near)
            root = root[root]
            if np.array_equal(root, before):
                break
        return pa.table({"node": ids, "root": ids[root], "links": found})

    return run


def _block_pairs(members: DataFrame, shared: DataFrame) -> DataFrame:
    """``(family, block, one, other)``: which blocks of a family to compare, from either side.

    ``shared`` has the ``node`` and ``bucket`` of texts that agree on a band.
    Two blocks meet if they hold texts of one bucket.
    """
    alone = members.select("family", "block", F.col("block").alias("one"), F.col("block").alias("other")).distinct()
    large = members.where("blocks > 1").select("node", "family", "block")
    held = shared.join(large, "node").groupBy("bucket").agg(F.any_value("family").alias("family"), F.collect_set("block").alias("held"))
    tied = held.where(F.size("held") > 1).select("family", "held", F.explode("held").alias("one"))
    tied = tied.select("family", "one", F.explode("held").alias("other")).where("one < other").distinct()
    return alone.unionByName(tied.select("family", F.explode(F.array("one", "other")).alias("block"), "one", "other"))


def similar_documents(docs: DataFrame, width: int = 5, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Find every document's near and exact copies.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row:

    - ``doc_id``;
    - ``class_id``: the smallest ``doc_id`` among all documents that links
      connect with it, its own if it has no link;
    - ``text_id``: the smallest ``doc_id`` with the same word sequence;
    - ``n_links``: how many other documents have a shingle-set Jaccard
      similarity of at least ``similarity`` with it, copies included.

    A text of fewer than ``width`` words is one shingle. Null counts as an
    empty text; texts without words match only equal texts. Repeated rows
    count as copies, and rows with one ``doc_id`` but different texts are
    different documents. Rows with a null ``doc_id`` are not compared: they return
    null ids and zero links. An empty table gives an empty result.
    """
    bands, rows = choose_bands(similarity, recall)
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = own.where("doc_id is not null").withColumn("content", F.xxhash64("text"))
    signed = stored(named.mapInArrow(
        _sign(width, bands, rows),
        "doc_id long, content long, key_1 long, key_2 long, n_shingles long, buckets array<long>",
    ), "signatures")

    # Texts get numbers of their own, as one doc_id may stand for several.
    texts = stored(
        signed.groupBy("key_1", "key_2").agg(
            F.min("doc_id").alias("text_id"), F.min_by("content", "doc_id").alias("content"), F.count("*").alias("copies"),
            F.max("n_shingles").alias("n_shingles"), F.any_value("buckets").alias("buckets"),
        ).withColumn("node", F.monotonically_increasing_id()), "texts")
    placed = texts.select("node", F.explode("buckets").alias("bucket"))
    low = placed.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("bucket", "low")
    shared = stored(placed.join(low, "bucket"), "buckets")
    candidates = connected_components(shared.select(F.col("node").alias("a"), F.col("low").alias("b")))

    # Texts that share their lowest common bucket mostly share a block, so the
    # clusters of a family that only a few texts tie together rarely meet.
    members = candidates.withColumnRenamed("root", "family").join(texts.select("node", "text_id", "content", "copies", "n_shingles"), "node")
    sizes = members.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = members.join(sizes, "family")
    homes = shared.join(members.where("blocks > 1").select("node"), "node", "left_semi").groupBy("node").agg(F.min("bucket").alias("home"))
    crowds = homes.groupBy("home").agg((F.ceil(8 * F.count("*") / BLOCK_TEXTS)).alias("cells"))
    homes = homes.join(crowds, "home").select("node", F.xxhash64("home", F.pmod(F.xxhash64("node"), "cells")).alias("cell"))
    members = stored(members.join(homes, "node", "left").withColumn(
        "block", F.coalesce(F.pmod("cell", "blocks"), F.lit(0)).cast("int")).drop("cell"), "members")
    tasks = members.join(_block_pairs(members, shared), ["family", "block"])
    checked = stored(
        tasks.join(named.withColumnRenamed("doc_id", "text_id"), ["text_id", "content"])
        .select("node", "family", "copies", "block", "one", "other", "text")
        .groupBy("family", "one", "other")
        .applyInArrow(_verify(width, similarity), "node long, root long, links long"), "links")

    # A family of one block is finished; the pieces of larger ones are joined.
    joined = connected_components(checked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    linked = stored(joined.join(texts.select("node", "text_id"), "node"), "classes")
    smallest = linked.groupBy("root").agg(F.min("text_id").alias("class_id"), F.count("*").alias("n_rows"))
    named_classes = join_per_key(linked.select("node", "root"), smallest, ["root"], linked.count()).select("node", "class_id")
    classes = (
        texts.select("key_1", "key_2", "text_id", "copies", "node")
        .join(links, "node", "left")
        .join(named_classes, "node", "left")
    )
    found = signed.select("doc_id", "key_1", "key_2").join(classes, ["key_1", "key_2"]).select(
        "doc_id", F.coalesce("class_id", "text_id").alias("class_id"), "text_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    unnamed = own.where("doc_id is null").select(
        "doc_id", F.lit(None).cast("long").alias("class_id"), F.lit(None).cast("long").alias("text_id"), F.lit(0).cast("long").alias("n_links"))
    return found.unionByName(unnamed)
