"""Prefix trie of conversations: which openings they share, and who ends where.

Conversations are first collapsed into distinct whole sequences with a weight,
so that thousands of equal conversations cost as much as one. A sequence that
is no proper prefix of another is a leaf. The nodes are the prefixes of the
distinct sequences, summed by weight.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdspark.llm.skew import join_per_key
from mdspark.llm.storage import stored

# Ids of this many consecutive numbers are written as one piece of an end list.
LIST_IDS = 4096
_NODE = ["key_1", "key_2", "depth"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth from 1, keyed by the turns up to it.

    A key is 128 bits: the exclusive or, in two versions, of a hash of every
    turn and its place.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit("second"), text, role).alias("two"), F.octet_length(text).cast("long").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "one", "two")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long")).select(
        "*", F.xxhash64("depth", "one", "two").alias("own_1"), F.xxhash64("two", "depth", "one").alias("own_2"))
    keyed = placed.select(
        "*", F.bit_xor("own_1").over(so_far).alias("key_1"), F.bit_xor("own_2").over(so_far).alias("key_2"),
        F.lead("depth").over(order).isNull().alias("last"))
    return keyed.select(
        "conv_id", *_NODE, F.col("key_1").bitwiseXOR(F.col("own_1")).alias("up_1"),
        F.col("key_2").bitwiseXOR(F.col("own_2")).alias("up_2"), "bytes", "last")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each sequence's ids; its pieces follow one another in order."""
    node, digest = None, None
    for batch in batches:
        rows = []
        for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    rows.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_batch(rows)
    if node is not None:
        yield _digest_batch([(*node, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"key_1": pa.int64(), "key_2": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def _end_lists(ends: DataFrame) -> DataFrame:
    """Hash of the comma-joined ids, in ascending order, that end at each node.

    Ids are joined in pieces of bounded size, and the pieces of a node pass
    through one running hash, so no list is ever held whole.
    """
    pieces = ends.groupBy(*_NODE, F.floor(F.col("conv_id") / LIST_IDS).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "piece")
    return ordered.select(*_NODE, "ids").mapInArrow(_hash_lists, "key_1 long, key_2 long, depth long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations, as nodes of one trie.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. ``conversations`` may list further ``conv_id``, of
    conversations without a turn. A node stands for the first ``depth`` turns
    that its members share; the root has depth 0 and every conversation as a
    member. Returns one row per node:

    - ``conv_id``: its smallest member, ``depth``, and ``parent_conv_id``, the
      smallest member of its parent (null for the root);
    - ``n_convs``: members, ``n_children``, and ``n_leaves``: nodes without
      children in its subtree, itself included;
    - ``saved_tokens``: what storing each turn of the subtree once saves, in
      UTF-8 bytes: (``n_convs`` - 1) times the last text, summed over its nodes;
    - ``ends_sha256``: SHA-256 of the ids of the members that end here,
      ascending and joined by commas.

    Turns are taken in order of ``turn``, null first; equal ones in order of a
    hash of role and text. Null roles and texts count as empty, repeated rows
    as turns of their own; rows without ``conv_id`` belong to no conversation.
    An empty table gives an empty result.
    """
    paths = stored(_prefixes(turns), "prefixes")
    ends = paths.where("last").select("conv_id", *_NODE)
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        silent = silent.join(paths.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
        nowhere = F.lit(0).cast("long")
        ends = ends.unionByName(silent.select("conv_id", *(nowhere.alias(c) for c in _NODE)))
    ends = stored(ends, "ends")

    # Whole sequences, each with its weight and its smallest conversation.
    sequences = ends.groupBy(*_NODE).agg(F.min("conv_id").alias("first"), F.count("*").alias("weight"))
    openings = paths.select(F.col("up_1").alias("key_1"), F.col("up_2").alias("key_2"), (F.col("depth") - 1).alias("depth")).distinct()
    leaves = sequences.join(openings, _NODE, "left_anti").select("first", F.lit(1).cast("long").alias("leaf"))
    sequences = sequences.select("first", "weight").join(leaves, "first", "left").na.fill(0, ["leaf"])
    sequences = stored(sequences, "sequences")
    steps = paths.drop("last").join(sequences, F.col("conv_id") == F.col("first")).drop("conv_id")
    zero = F.lit(0).cast("long")
    roots = sequences.select(
        *(zero.alias(c) for c in _NODE), *(F.lit(None).cast("long").alias(c) for c in ("up_1", "up_2")), zero.alias("bytes"), "first", "weight", "leaf")
    steps = stored(steps.unionByName(roots), "steps")

    nodes = stored(steps.groupBy(*_NODE).agg(
        F.min("first").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.max("up_1").alias("up_1"), F.max("up_2").alias("up_2"), F.max("bytes").alias("bytes")), "nodes")

    # What a node saves is counted on the path of its smallest member alone, and
    # summed upwards along each path; a node adds up the paths through it.
    savings = nodes.select(F.col("conv_id").alias("first"), "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saves"))
    upwards = Window.partitionBy("first").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    saved = steps.select("first", *_NODE).join(savings, ["first", "depth"], "left").select(
        *_NODE, F.sum(F.coalesce("saves", zero)).over(upwards).alias("saves"))
    saved = saved.groupBy(*_NODE).agg(F.sum("saves").alias("saved_tokens"))

    up = ["up_1", "up_2", "up_depth"]
    below = nodes.withColumn("up_depth", F.col("depth") - 1)
    fans = below.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_rows"))
    parents = stored(nodes.select(
        F.col("key_1").alias("up_1"), F.col("key_2").alias("up_2"), F.col("depth").alias("up_depth"), F.col("conv_id").alias("parent_conv_id"),
    ).join(fans, up), "parents")
    root = below.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    below = join_per_key(below.where("depth > 0"), parents, up, nodes.count()).unionByName(root)

    counts = parents.select(
        F.col("up_1").alias("key_1"), F.col("up_2").alias("key_2"), F.col("up_depth").alias("depth"), F.col("n_rows").alias("n_children"))
    nothing = hashlib.sha256().hexdigest()
    return below.join(saved, _NODE).join(counts, _NODE, "left").join(_end_lists(ends), _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
