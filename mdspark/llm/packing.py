"""Pack documents into fixed-length sequences with large-item matching.

Packing depends on lengths alone, and there are at most as many lengths as a
sequence has tokens. So the plan is made from a histogram of lengths, for
whole runs of equal bins at once, and then looked up for every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdspark.llm.storage import stored
from mdspark.llm.tokens import CACHED_WORDS, vocabulary_path, word_vocabulary

# Documents of one length are ranked in groups of about this many.
RANKED_ROWS = 200_000


def plan_bins(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` items of every length into bins of ``capacity``.

    Items above a third of the capacity pair greedily: the largest left takes
    the largest partner that fits. Smaller ones, largest first, go where they
    leave the least room, and open new bins only where none has room.

    Returns int64 rows ``(length, first rank, number, first bin, offset)``:
    the items ranked from ``first rank`` on among their length go to
    consecutive bins, each at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    used = dict.fromkeys(left, 0)
    rows: list[tuple[int, int, int, int, int]] = []
    open_bins: dict[int, list[tuple[int, int]]] = {}
    total = 0

    def place(length: int, number: int, first_bin: int, offset: int) -> None:
        rows.append((length, used[length], number, first_bin, offset))
        used[length] += number
        left[length] -= number

    def keep(room: int, first_bin: int, number: int) -> None:
        if room > 0 and number > 0:
            open_bins.setdefault(room, []).append((first_bin, number))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        for partner in (n for n in large if n <= min(length, capacity - length)):
            number = left[length] // 2 if partner == length else min(left[length], left[partner])
            if number:
                place(length, number, total, 0)
                place(partner, number, total, length)
                keep(capacity - length - partner, total, number)
                total += number
            if not left[length]:
                break
        if left[length]:
            keep(capacity - length, total, left[length])
            total += left[length]
            place(length, left[length], total - left[length], 0)

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        for room in sorted(r for r in open_bins if r >= length):
            each = room // length
            while left[length] and open_bins.get(room):
                first_bin, number = open_bins[room].pop()
                # A bin that took one has the least room, so each is filled up before the next.
                full = min(number, left[length] // each)
                last = min(number - full, 1)
                for bins, times in ((full, each), (last, left[length] - full * each)):
                    if bins:
                        for i in range(times):
                            place(length, bins, first_bin, capacity - room + i * length)
                        keep(room - times * length, first_bin, bins)
                        first_bin += bins
                keep(room, first_bin, number - full - last)
            if not open_bins.get(room):
                open_bins.pop(room, None)
            if not left[length]:
                break
        each = capacity // length
        for number, times in ((left[length] // each, each), (1, left[length] % each)):
            if number and times:
                for i in range(times):
                    place(length, number, total, i * length)
                keep(capacity - times * length, total, number)
                total += number
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _cut(path: str, capacity: int, end_id: int, cached_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_vocabulary(path, cached_words), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048, end_id: int = 0, cached_words: int = CACHED_WORDS
) -> DataFrame:
    """Tokenize ``docs`` and give every piece its place in a packed sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    text is encoded whole with the tokenizer file ``vocabulary`` and followed
    by ``end_id``. Only documents longer than ``capacity`` tokens are cut. More
    ``cached_words`` save time where workers have the memory.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids
    of the document before it), ``length``, ``ids_crc32`` (of its
    little-endian 32-bit ids), ``sequence_id`` and ``offset`` in that
    sequence. Null and empty texts are the end id alone. Every row is packed,
    repeated rows and null ids too. An empty table gives an empty result.
    """
    path = vocabulary or vocabulary_path("word_bpe_49k.json")
    pieces = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
            _cut(path, capacity, end_id, cached_words), "doc_id long, piece int, start long, length long, ids_crc32 long"),
        "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_bins(counts, capacity)
    shift = 1 << 40
    keys = plan[:, 0] * shift + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * shift + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 3] + rank.to_numpy() - plan[at, 1], "offset": plan[at, 4]})

    groups = max(1, -(-sum(counts.values()) // RANKED_ROWS))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("length").orderBy("part")) - F.col("size")
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("number", F.row_number().over(order) - 1).join(
        sizes.select("length", "part", before.alias("before")), ["length", "part"])
    placed = ranked.withColumn("place", look_up("length", F.col("before") + F.col("number")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
