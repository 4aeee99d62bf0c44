"""A prefix trie over conversations: which openings they share, and what that would save.

Conversations are cut into shards by ranges of their id.  A shard keeps, for every place
and turn, the set of conversations that have this turn there as the bits of one integer.
It walks down from all its conversations: intersecting the bits of a node with those of
the next turns gives the children, their bit counts the members, and the conversations
that end at a node its end list.

Nodes of different shards meet by a hash of their turns.  A node that many conversations
share so sends one row for each shard.  Sums over a subtree add up over shards, since each
node counts only in the shard of its smallest conversation.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.common import Stage, whole_groups

#: Conversations of a shard, and turns from which a shard takes no further conversation.
SHARD_CONVERSATIONS, SHARD_TURNS = 2048, 50_000

#: A node's name: a hash of its parent's name and its last turn.
_NAME_BYTES = 16
_ROOT = bytes(_NAME_BYTES)

_LOCAL = pa.schema([("shard", pa.int64()), ("row", pa.int32()), ("parent", pa.int32()), ("stop", pa.int32()),
                    ("node", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("members", pa.int64()),
                    ("chars", pa.int64()), ("ends", pa.string())])
_LOCAL_SQL = ("shard long, row int, parent int, stop int, node binary, depth long, conv_id long, members long, "
              "chars long, ends string")


def bits_of(value: int) -> Iterator[int]:
    """Places of the set bits, from the lowest on."""
    while value:
        low = value & -value
        yield low.bit_length() - 1
        value ^= low


def shard_nodes(convs: list[int], turns: list[list[tuple[bytes, int]]]) -> list[tuple]:
    """Nodes of the trie of one shard, each before its subtree.

    ``convs`` ascend; ``turns`` holds the digest and length of every turn of each.  A row
    has the node's place, its parent's, the end of its subtree, its name, depth, smallest
    conversation, number of members, length of its last turn and the ids that end there.
    """
    having: defaultdict[tuple[int, bytes], int] = defaultdict(int)
    ending: defaultdict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        for place, (digest, _) in enumerate(own):
            having[place, digest] |= 1 << i
        ending[len(own)] |= 1 << i

    rows: list[tuple] = []
    stops: dict[int, int] = {}
    path: list[int] = []                                       # rows of the node's ancestors
    todo = [((1 << len(convs)) - 1, 0, _ROOT, 0)] if convs else []
    while todo:
        members, depth, name, chars = todo.pop()
        for closed in path[depth:]:
            stops[closed] = len(rows)
        del path[depth:]
        ends = members & ending[depth]
        first = (members & -members).bit_length() - 1
        path.append(len(rows))
        rows.append((path[-2] if depth else -1, name, depth, convs[first], members.bit_count(), chars,
                     ",".join(str(convs[i]) for i in bits_of(ends)) if ends else None))
        rest = members ^ ends
        while rest:
            digest, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & having[depth, digest]
            rest ^= child
            todo.append((child, depth + 1, hashlib.blake2b(name + digest, digest_size=_NAME_BYTES).digest(), size))
    return [(i, parent, stops.get(i, len(rows)), *row) for i, (parent, *row) in enumerate(rows)]


def _local_tries(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Tries of shards of up to ``most`` conversations.

    Rows ``(conv_id, digest, chars)`` are sorted by conversation and turn.
    """
    convs: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0

    def trie() -> pa.RecordBatch:
        rows = shard_nodes(convs, turns)
        columns = [convs[:1] * len(rows), *zip(*rows, strict=True)]
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, _LOCAL.types, strict=True)], schema=_LOCAL)

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "digest", "chars"))
        for conv, digest, chars in zip(*columns, strict=True):
            if not convs or conv != convs[-1]:
                if len(convs) == most or held >= SHARD_TURNS:
                    yield trie()
                    convs, turns, held = [], [], 0
                convs.append(conv)
                turns.append([])
            if digest is not None:
                turns[-1].append((digest, chars))
                held += 1
    if convs:
        yield trie()


def _subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each shard adds to its nodes: sums over the nodes below whose smallest conversation it has."""
    for rows in whole_groups(batches, "shard"):
        column = {c: rows.column(c).to_numpy(zero_copy_only=False) for c in rows.schema.names if c != "node"}
        at = np.arange(len(rows))
        first = at - column["row"]                             # where the row's shard starts
        parent, stop = column["parent"] + first, column["stop"] + first
        own, top = column["conv_id"] == column["least"], column["parent"] < 0

        def below(value: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(np.where(own, value, 0)))
            return sums[stop] - sums[at]

        yield pa.record_batch({
            "node": rows.column("node"), "depth": pa.array(column["depth"]), "conv_id": pa.array(column["least"]),
            "parent_conv_id": pa.array(column["least"][parent], mask=top), "n_convs": pa.array(column["all"]),
            "n_children": pa.array(np.bincount(parent[own & ~top], minlength=len(rows))),
            "n_leaves": pa.array(below(~column["inner"])),
            "saved_tokens": pa.array(below((column["all"] - 1) * column["chars"]))})


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined lists of each node; rows are sorted by node and shard, and never held."""
    node, state = None, None
    for batch in batches:
        found: list[tuple[bytes, str]] = []
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if name == node:
                state.update(b",")
            else:
                if state:
                    found.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256()
            state.update(ends.encode())
        yield pa.record_batch({"node": pa.array([n for n, _ in found], pa.binary()),
                               "ends_sha256": pa.array([d for _, d in found], pa.string())})
    if state:
        yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": pa.array([state.hexdigest()])})


def prefix_trie(turns: DataFrame, stage: Stage, conversations: DataFrame | None = None,
                shard: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns (conv_id, turn, role, text)``.

    An opening is the role and text of the first ``depth`` turns; depth 0 is the root.  Turns
    are ordered by ``turn``, null first; null roles and texts count as empty.  Turns of equal
    number are ordered by a digest.  ``conversations`` may name ids (``conv_id``) that have no turns: they end
    at the root.  ``shard`` is the number of conversations in a shard.  Rows without ``conv_id`` are left out, other columns ignored.

    Returns ``conv_id`` (the smallest that starts so), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that need no second
    pass if every shared turn at or below the node is kept once) and ``ends_sha256`` (of the
    ids that end here, ascending and joined by commas).  A task holds some 100 bytes for
    each turn of a shard, however long the texts; one conversation is never split.  An
    empty table gives no rows.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    slim = turns.select("conv_id", "turn", F.length(text).cast("long").alias("chars"), F.unhex(
        F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"))
    if conversations is not None:
        slim = slim.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    # Stored first, as sorting by ranges reads its input twice.
    slim = stage(slim.where("conv_id is not null"), "turns")
    local = stage(slim.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
                  .select("conv_id", "digest", "chars").mapInArrow(lambda rows: _local_tries(rows, shard), _LOCAL_SQL), "shards")

    whole = local.groupBy("node").agg(F.min("conv_id").alias("least"), F.sum("members").alias("all"),
                                      F.max(F.expr("stop > row + 1")).alias("inner"))
    sums = (local.drop("ends", "members").join(whole, "node").repartition("shard").sortWithinPartitions("shard", "row")
            .mapInArrow(_subtree_sums, "node binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
                                       "n_children long, n_leaves long, saved_tokens long"))
    same = ["node", "depth", "conv_id", "parent_conv_id", "n_convs"]
    nodes = sums.groupBy("node").agg(*[F.max(c).alias(c) for c in same[1:]],
                                     *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    ends = (local.where("ends is not null").select("node", "shard", "ends").repartition("node")
            .sortWithinPartitions("node", "shard").mapInArrow(_list_digests, "node binary, ends_sha256 string"))
    return (nodes.join(ends, "node", "left").drop("node")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
