"""The prefix trie of conversations, with statistics of every node.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it.  Equal conversations are merged first.  The rest are put in
order of their turns, so that conversations with a common beginning lie together,
and cut into shards of bounded size.  Each shard numbers its distinct turns
densely and packs its part of the trie into a double array, which is then
traversed to count members, leaves and bytes.  Only the nodes on a shard's first
and last conversation can reach into other shards.  Every figure is a sum or a
minimum over the shards, each shard counting those nodes that begin in it, so
these upper nodes are merged by one grouping.

A null role or text counts as empty.  Turns that share a number follow one another
by role, then text.  A conversation may have no turns; it is a member of the root
alone.  Turns without a conversation id belong to no conversation and are left out.
Without conversations there are no nodes, not even a root.  A conversation is held
as one row of about 24 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareshift.session import cut_lineage

KEY = 16
SHARD_TURNS = 1 << 18
ID_BLOCK = 1 << 10
TRIED_SLOTS = 256
NODE_SCHEMA = ("key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
               "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of (role, text) in order of ``turn``, null first."""
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(turn))
    return (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(ordered.alias("turns"))
                 .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def _paths(conversations: DataFrame) -> DataFrame:
    """Distinct conversations as ``path``, a digest of ``KEY`` bytes per turn, with blocks of their sorted ids."""
    def digest(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0))).alias("sizes"))
    return (rows.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
                .agg(F.any_value("sizes").alias("sizes"), F.array_sort(F.collect_set("conv_id")).alias("ids")))


class DoubleArray:
    """A trie over sequences of dense labels, given one after another in ``labels``.

    The child of state ``s`` by label ``l`` is ``base[s] + l``, provided that ``check`` names ``s`` there.
    """

    def __init__(self, labels: np.ndarray, lengths: np.ndarray) -> None:
        self.labels, self.lengths = labels, lengths
        self.starts = np.cumsum(lengths) - lengths
        self.base = np.zeros(1, np.int64)
        self.check = np.zeros(1, np.int64)  # the root is its own parent
        for depth, rows, states in self.walk():
            on = lengths[rows] > depth
            if on.any():
                edges = np.stack([states[on], labels[self.starts[rows[on]] + depth]])
                self._add_children(*np.unique(edges, axis=1))

    def walk(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Follow all sequences at once: each depth, the sequences that reach it, and their states there."""
        rows, depth = np.arange(len(self.lengths)), 0
        states = np.zeros(len(rows), np.int64)
        while len(rows):
            yield depth, rows, states
            on = self.lengths[rows] > depth
            rows = rows[on]
            states = self.base[states[on]] + self.labels[self.starts[rows] + depth]
            depth += 1

    def _add_children(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Give each parent a base at which the slots of all its children are free."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(first, append=len(parents))
        free = np.flatnonzero(self.check < 0)[:TRIED_SLOTS]
        for at, count in zip(first[counts > 1].tolist(), counts[counts > 1].tolist()):
            own = labels[at:at + count]
            self._fill(parents[at], own, self._fit(free, own - own[0]) + own - own[0])
        single = first[counts == 1]
        slots = np.flatnonzero(self.check < 0)[:len(single)]
        new = len(self.check) + np.arange(len(single) - len(slots))
        self._fill(parents[single], labels[single], np.append(slots, new))

    def _fit(self, free: np.ndarray, steps: np.ndarray) -> int:
        """The first of the ``free`` slots from which all steps lead to free ones, or else the end of the array."""
        slots = free[free + steps[-1] < len(self.check)]
        for step in steps.tolist():
            slots = slots[self.check[slots + step] < 0]
            if not len(slots):
                return len(self.check)
        return int(slots[0])

    def _fill(self, parents, labels: np.ndarray, slots: np.ndarray) -> None:
        more = slots.max(initial=-1) + 1 - len(self.check)
        if more > 0:
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))
        self.check[slots] = parents
        self.base[parents] = slots - labels if np.ndim(parents) else slots[0] - labels[0]


def _common_turns(a: bytes, b: bytes) -> int:
    same, most = 0, min(len(a), len(b)) // KEY
    while same < most and a[same * KEY:same * KEY + KEY] == b[same * KEY:same * KEY + KEY]:
        same += 1
    return same


def _dense(keys: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Numbers for the distinct keys, in the order in which they first appear from the root down."""
    order = np.argsort(depths, kind="stable")
    _, seen, which = np.unique(keys[order], return_index=True, return_inverse=True)
    rank = np.empty(len(seen), np.int64)
    rank[np.argsort(seen)] = np.arange(len(seen))
    labels = np.empty(len(keys), np.int64)
    labels[order] = rank[which]
    return labels


def _shard_nodes(paths: list[bytes], sizes: list[list[int]], members: list[int], firsts: list[int], ends: list[str],
                 before: int, after: int) -> pa.RecordBatch:
    """The nodes of a shard of sorted paths, which shares ``before`` turns with the path before it and ``after`` with the next."""
    lengths = np.array([len(p) // KEY for p in paths])
    depths = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = np.frombuffer(b"".join(paths), f"S{KEY}")
    trie = DoubleArray(_dense(keys, depths), lengths)
    n_bytes, members, firsts = np.array([b for s in sizes for b in s], np.int64), np.array(members), np.array(firsts)

    slots = len(trie.check)
    n_convs, size, depth_of, saved, leaves, children = np.zeros((6, slots), np.int64)
    first = np.full(slots, np.iinfo(np.int64).max)
    begins, end_of = np.ones(slots, bool), np.full(slots, -1)
    key_of = np.full(slots, None, object)
    levels, spines = [], [(0, before, hashlib.md5()), (len(paths) - 1, after, hashlib.md5())]
    for depth, rows, states in trie.walk():
        levels.append(np.unique(states))
        np.add.at(n_convs, states, members[rows])
        np.minimum.at(first, states, firsts[rows])
        depth_of[states] = depth
        if depth:
            size[states] = n_bytes[trie.starts[rows] + depth - 1]
        ended = lengths[rows] == depth
        end_of[states[ended]] = rows[ended]
        for row, shared, digest in spines:  # the shard's first and last path
            if depth <= shared:
                state = states[0 if row == 0 else -1]
                digest.update(paths[row][(depth - 1) * KEY:depth * KEY] if depth else b"")
                key_of[state] = digest.digest()
        if depth <= before:
            begins[states[0]] = False

    saved += (n_convs - begins) * size
    inner = np.zeros(slots, bool)
    for level in levels[1:]:
        inner[trie.check[level]] = True
    if after == lengths[-1]:  # the next shard goes on from here
        inner[end_of == len(paths) - 1] = True
    leaves += ~inner
    for level in reversed(levels[1:]):
        parents = trie.check[level]
        np.add.at(saved, parents, saved[level])
        np.add.at(leaves, parents, leaves[level])
        np.add.at(children, parents, begins[level])

    nodes = np.concatenate(levels)
    parents = trie.check[nodes]
    root = nodes == 0
    return pa.record_batch({
        "key": pa.array(key_of[nodes], pa.binary()),
        "parent_key": pa.array(np.where(root, None, key_of[parents]), pa.binary()),
        "conv_id": first[nodes], "depth": depth_of[nodes],
        "parent_conv_id": pa.array(first[parents], mask=root),
        "n_convs": n_convs[nodes], "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes],
        "ends_sha256": pa.array([ends[row] if row >= 0 else None for row in end_of[nodes].tolist()], pa.string())})


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie over ``conversations`` (``conv_id``, ``turns``: array of (role, text)).

    ``conv_id`` is the smallest member and names the node together with ``depth``; ``parent_conv_id`` is that of
    its parent.  ``n_convs``, ``n_children`` and ``n_leaves`` count members, children, and childless nodes from
    here down.  ``saved_tokens`` is what the shared turns from here down save: bytes of text times members
    beyond the first.  ``ends_sha256`` digests the ids of the members that end here.
    """
    ordered = cut_lineage(_paths(conversations).repartitionByRange("path").sortWithinPartitions("path", "block")
                          .withColumn("part", F.spark_partition_id()))
    edges, last = {}, None  # per partition: turns shared with the path before it and the one after it
    for row in ordered.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).orderBy("part").toLocalIterator():
        edges[row.part] = [0, 0]
        if last is not None:
            edges[last.part][1] = edges[row.part][0] = _common_turns(last.high, row.low)
        last = row

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, turns, digest, before, after = tuple([] for _ in range(5)), 0, None, 0, 0
        for batch in batches:
            for path, sizes, ids, part in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "ids", "part"))):
                paths, all_sizes, members, firsts, ends = lists
                if digest is None:
                    before, after = edges[part]
                text = ",".join(map(str, ids)).encode()
                if paths and paths[-1] == path:
                    digest.update(b"," + text)
                    members[-1] += len(ids)
                    continue
                if paths:
                    ends.append(digest.hexdigest())
                if turns >= shard_turns:
                    shared = _common_turns(paths[-1], path)
                    yield _shard_nodes(*lists, before, shared)
                    lists, turns, before = tuple([] for _ in range(5)), 0, shared
                    paths, all_sizes, members, firsts, ends = lists
                digest = hashlib.sha256(text)
                paths.append(path)
                all_sizes.append(sizes)
                members.append(len(ids))
                firsts.append(ids[0])
                turns += len(sizes) + 1
        if digest is not None:
            lists[4].append(digest.hexdigest())
            yield _shard_nodes(*lists, before, after)

    nodes = cut_lineage(ordered.select("path", "sizes", "ids", "part").mapInArrow(shards, NODE_SCHEMA))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    upper = nodes.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"), *sums,
        F.max("ends_sha256").alias("ends_sha256"))
    below = nodes.where(F.col("key").isNull())
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    hanging = (below.where(F.col("parent_key").isNotNull()).drop("parent_conv_id").unionByName(upper)
                    .join(parents, "parent_key", "left"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    return below.where(F.col("parent_key").isNull()).select(*columns).unionByName(hanging.select(*columns))
