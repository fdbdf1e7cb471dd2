"""The prefix tree of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are dealt into shards of neighbouring ids. A shard keeps, for each turn at each position, a bitmap of the
conversations that have it there. Going down from the root, the bitmap of a node and that of a next turn give the
members of the child; counts of bits give its size, and the members that end there are listed. Only turns that a member
really has are looked up, so the work is in proportion to the nodes.

The shards' nodes are then merged by a hash of their path, so a node of very many conversations is one row for each
shard. Sums over a node's descendants need no walk through the merged tree: the value of a node is given to the shard of
its smallest member, where it lies below the same ancestors, and the shards' sums add up to the whole.

A shard holds about 1000 conversations, as 16 bytes and a length for each turn; a single conversation must fit into a
worker in this form.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.llm.scratch import Scratch

#: Conversations of a shard agree in their ids but for so many bits.
SHARD_BITS = 10
ROOT = bytes(16)
NODES = pa.schema([("shard", pa.int64()), ("place", pa.int64()), ("size", pa.int64()), ("key", pa.binary()), ("parent", pa.binary()),
                   ("depth", pa.int64()), ("members", pa.int64()), ("conv_id", pa.int64()), ("n_chars", pa.int64()), ("ends", pa.string())])


def digest_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, digest and n_chars of each turn; a null role or text counts as empty.

    Other columns are left out. Rows without a conv_id belong to no conversation and are left out too.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), digest.alias("digest"), F.length(text).cast("long").alias("n_chars"))


def bits(members: int) -> Iterator[int]:
    """Positions of the set bits, from the lowest."""
    while members:
        lowest = members & -members
        yield lowest.bit_length() - 1
        members ^= lowest


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[list]:
    """Nodes of one shard, each before its descendants, without shard, place and size.

    ``ids`` ascend; ``turns`` has the (digest, characters) of each conversation's turns.
    """
    postings, ending = defaultdict(int), defaultdict(int)
    for i, own in enumerate(turns):
        for depth, (digest, _) in enumerate(own):
            postings[depth, digest] |= 1 << i
        ending[len(own)] |= 1 << i
    waiting = [(ROOT, None, 0, (1 << len(ids)) - 1, 0)]
    while waiting:
        key, parent, depth, members, n_chars = waiting.pop()
        ends = members & ending[depth]
        listed = ",".join([str(ids[i]) for i in bits(ends)]) if ends else None
        yield [key, parent, depth, members.bit_count(), ids[(members & -members).bit_length() - 1], n_chars, listed]
        rest = members ^ ends
        while rest:
            digest, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, digest]
            waiting.append((blake2b(key + digest, digest_size=16).digest(), key, depth + 1, child, size))
            rest ^= child


def subtree_sizes(depths: np.ndarray) -> np.ndarray:
    """Nodes in each node's subtree, itself included, for nodes that stand before their descendants."""
    ends, path = np.empty(len(depths), np.int64), []
    for place, depth in enumerate(depths.tolist()):
        while len(path) > depth:
            ends[path.pop()] = place
        path.append(place)
    ends[path] = len(depths)
    return ends - np.arange(len(depths))


def _shard(rows: pa.Table) -> pa.Table:
    """The nodes of one shard from its turns."""
    order = pc.sort_indices(rows, [("conv_id", "ascending"), ("turn", "ascending"), ("digest", "ascending")], null_placement="at_start")
    rows = rows.take(order)
    turns: dict[int, list] = {}
    for conv, digest, n_chars in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "digest", "n_chars"))):
        own = turns.setdefault(conv, [])
        if digest is not None:
            own.append((digest, n_chars))
    columns = list(zip(*shard_nodes(list(turns), list(turns.values()))))
    n = len(columns[0])
    sizes = subtree_sizes(np.array(columns[2]))
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip([[rows.column("shard")[0].as_py()] * n, range(n), sizes, *columns], NODES)], schema=NODES)


def _subtree_sums(rows: pa.Table) -> pa.Table:
    """For each node of a shard the sums of ``saved`` and ``leaves`` over its subtree."""
    rows = rows.sort_by("place")
    place, size = (rows.column(c).to_numpy() for c in ("place", "size"))
    sums = []
    for name in ("saved", "leaves"):
        until = np.concatenate([[0], np.cumsum(rows.column(name).to_numpy())])
        sums.append(pa.array(until[place + size] - until[place]))
    return pa.Table.from_arrays([rows.column("key"), *sums], ["key", "saved", "leaves"])


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lists of each node, which follow each other, joined by commas."""
    current, digest = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = key, sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["key", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns``, the empty one included.

    ``turns`` comes from :func:`digest_turns`. Its turns are ordered by ``turn``, null first, and by digest where that is
    equal; repeated rows are turns of their own. A row without a digest names a conversation and adds no turn, so that
    conversations without turns can take part. An empty table has no openings.

    Returns conv_id (the smallest conversation that begins so), depth (turns), parent_conv_id (null at the root),
    n_convs, n_children, n_leaves (openings below that no conversation continues), saved_tokens (characters that need not
    be stored again, here and below), and ends_sha256 (digest of the ids of the conversations that end here).
    """
    shards = turns.withColumn("shard", F.shiftright("conv_id", SHARD_BITS)).groupBy("shard")
    nodes = scratch.save(shards.applyInArrow(_shard, "shard long, place long, size long, key binary, parent binary, depth long, members long, conv_id long, n_chars long, ends string"), "nodes")
    merged = nodes.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.sum("members").alias("n_convs"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("n_chars").alias("n_chars"))
    merged = scratch.save(merged, "merged")
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    tree = merged.join(children, "key", "left").fillna(0, ["n_children"])

    value = tree.select("key", "conv_id", ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaves"))
    own = nodes.select("shard", "place", "size", "key", "conv_id").join(value, ["key", "conv_id"], "left").fillna(0, ["saved", "leaves"])
    below = own.groupBy("shard").applyInArrow(_subtree_sums, "key binary, saved long, leaves long").groupBy("key")
    sums = below.agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    ends = nodes.where("ends is not null").select("key", "ends", "shard").repartition("key").sortWithinPartitions("key", "shard")
    ends = ends.select("key", "ends").mapInArrow(_end_digests, "key binary, ends_sha256 string")
    parents = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = tree.join(sums, "key").join(ends, "key", "left").join(parents, "parent", "left")
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
