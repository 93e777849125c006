"""Write documents as packed rows of token ids, ready to be read as matrices."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdspark.llm.tokens import vocabulary_path

# Documents are packed together in windows of about this many tokens.
WINDOW_TOKENS = 1 << 22
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED_WORDS = 400_000


@lru_cache(maxsize=2)
def byte_vocabulary(path: str):
    """The lossless byte-level vocabulary in a rank file."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


class _Words(dict):
    """Ids as 16-bit little-endian bytes by word, filled on demand, bounded."""

    def __init__(self, encoding) -> None:
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = found = array("H", self.encoding.encode_ordinary(word)).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text. A token never spans the end of a word and the space after it."""
        if "  " in text:
            return array("H", self.encoding.encode_ordinary(text)).tobytes()
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


class BinSearch:
    """Bins by the room they have left, in a segment tree over capacities."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        node = room + self.leaves
        while node:
            self.filled[node] += 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the fullest bin with room for ``length``, and its room."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room, up = node - self.leaves, node
        while up:
            self.filled[up] -= 1
            up >>= 1
        return self.bins[room].pop(), room


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: item numbers by bin, none fuller than ``capacity``."""
    search, bins = BinSearch(capacity), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = search.take(lengths[item])
        if found is None:
            found = len(bins), capacity
            bins.append([])
        number, room = found
        bins[number].append(item)
        search.add(room - lengths[item], number)
    return bins


_SCHEMA = (
    "sequence_id long, n_tokens int, doc_ids array<long>, starts array<long>, segment_ends array<int>, input_ids binary, position_ids binary"
)


def _write(path: str, capacity: int, end_id: int):
    def rows(pieces: list[tuple], first_id: int) -> Iterator[pa.RecordBatch]:
        bins = pack([len(p[2]) // 2 for p in pieces], capacity)
        for at in range(0, len(bins), 512):
            held: list[tuple] = []
            for number, items in enumerate(bins[at : at + 512], at):
                own = [pieces[i] for i in items]
                sizes = np.array([len(p[2]) // 2 for p in own])
                ends = np.cumsum(sizes)
                places = np.zeros(capacity, np.uint16)
                places[: ends[-1]] = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
                ids = b"".join(p[2] for p in own)
                ids += end_id.to_bytes(2, "little") * (capacity - int(ends[-1]))
                held.append((first_id + number, int(ends[-1]), [p[0] for p in own], [p[1] for p in own], ends.tolist(), ids, places.tobytes()))
            kinds = (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary())
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(zip(*held), kinds)],
                ["sequence_id", "n_tokens", "doc_ids", "starts", "segment_ends", "input_ids", "position_ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _Words(byte_vocabulary(path)), end_id.to_bytes(2, "little")
        next_id = TaskContext.get().partitionId() << 40
        pieces, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = words.encode(text.as_py() or "") + end
                for at in range(0, len(ids), 2 * capacity):
                    pieces.append((doc_id.as_py(), at // 2, ids[at : at + 2 * capacity]))
                tokens += len(ids) // 2
                if tokens >= WINDOW_TOKENS:
                    yield from rows(pieces, next_id)
                    next_id += len(pieces)
                    pieces, tokens = [], 0
        if pieces:
            yield from rows(pieces, next_id)

    return run


def token_rows(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048, end_id: int = 50256) -> DataFrame:
    """Encode whole texts and pack them into rows of ``capacity`` token ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document is its ids and ``end_id``; longer ones are split without loss.
    Returns one row per sequence:

    - ``sequence_id``, ``n_tokens`` (without padding);
    - ``doc_ids`` and ``starts``: the document of each segment, and how many of
      its ids come before;
    - ``segment_ends``: cumulative segment lengths;
    - ``input_ids`` and ``position_ids``: ``capacity`` little-endian 16-bit
      integers, padded with ``end_id`` and 0. Stacked, they are the id matrix;
      positions start again at 0 with every segment.

    Null and empty texts are the end id alone; null ids, repeated rows and
    empty tables are allowed. Nothing is shuffled: each task packs what it reads.
    """
    path = vocabulary or vocabulary_path("byte_bpe_50k.tiktoken")
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return own.mapInArrow(_write(path, capacity, end_id), _SCHEMA)
