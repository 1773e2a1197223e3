"""The tree of conversation openings, by double-array tries.

Every distinct sequence of first turns is a node.  Conversations are paths of turns; in their order
they are dealt into shards, each a range of openings that follow one another, so an opening that most
conversations share is split like any other.  A shard packs its tree into the two arrays of a
double-array trie: the child of node ``s`` by turn ``t`` is slot ``BASE[s] + t``, and ``CHECK`` of that
slot is ``s``.  Only nodes on the first and last path of a shard can be in other shards too; these
few are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.session import saved

KEY_BYTES = 16  # of each turn in a path
SHARD_TURNS = 500_000
IDS_AT_ONCE = 100_000  # conversation ids in one cell
SLOTS_TRIED = 4096
NO_MEMBERS = hashlib.sha256().hexdigest()

NODES = (
    "spine long, inner boolean, key binary, parent_key binary, words long, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


@dataclass(frozen=True)
class Path:
    """A distinct sequence of turns, with how many conversations consist of it."""

    turns: bytes
    words: list[int]
    convs: int
    first: int
    ends: str


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Path]:
    """Join the parts of equal paths; their ids are hashed as they come, in ascending order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for turns, parts in groupby(rows, itemgetter(0)):
        digest, convs, first, words = hashlib.sha256(), 0, None, []
        for _, words, n, least, ids in parts:
            digest.update(f",{ids}".encode() if convs else ids.encode())
            convs, first = convs + n, least if first is None else first
        yield Path(turns, words, convs, first, digest.hexdigest())


class DoubleArray:
    """A trie of sequences of turn numbers; the root is slot 0."""

    def __init__(self, turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        self.turns, self.starts, self.lengths = turns, starts, lengths
        size = len(turns) + int(turns.max(initial=0)) + 2
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1)
        self.check[0], self.free = 0, np.arange(1, size)
        slots, numbers = np.zeros(len(starts), np.int64), int(turns.max(initial=0)) + 1
        for depth in range(int(lengths.max(initial=0))):
            there = np.flatnonzero(lengths > depth)
            edges, edge = np.unique(slots[there] * numbers + turns[starts[there] + depth], return_inverse=True)
            self._place(edges // numbers, edges % numbers)
            slots[there] = (self.base[edges // numbers] + edges % numbers)[edge]

    def _place(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give each parent a base where the slots of all its turns are free, the largest families first."""
        nodes, first, sizes = np.unique(parents, return_index=True, return_counts=True)
        families = np.flatnonzero(sizes > 1)
        for family in families[np.argsort(-sizes[families], kind="stable")]:
            children = turns[first[family] : first[family] + sizes[family]]
            self.base[nodes[family]] = base = self._fit(children)
            self.check[base + children] = nodes[family]
        if len(families):
            self.free = self.free[self.check[self.free] < 0]
        single = first[sizes == 1]
        self._grow(len(single))
        slots, self.free = self.free[: len(single)], self.free[len(single) :]
        self.base[parents[single]], self.check[slots] = slots - turns[single], parents[single]

    def _fit(self, children: np.ndarray) -> int:
        offsets = children - children[0]
        for slot in self.free[:SLOTS_TRIED]:
            if slot + offsets[-1] >= len(self.check):
                break
            if (self.check[slot + offsets] < 0).all():
                return slot - children[0]
        end = len(self.check)  # beyond all others there is always room
        self._grow(len(self.free) + int(offsets[-1]) + 1)
        return end - children[0]

    def _grow(self, free: int) -> None:
        """Have at least so many free slots."""
        more, size = free - len(self.free), len(self.check)
        if more > 0:
            more = max(more, size // 2)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))
            self.free = np.append(self.free, np.arange(size, size + more))

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Follow all sequences at once: at each depth, those that reach it and their slots."""
        there, slots = np.arange(len(self.starts)), np.zeros(len(self.starts), np.int64)
        for depth in range(int(self.lengths.max(initial=0)) + 1):
            if depth:
                longer = self.lengths[there] >= depth
                there, before = there[longer], slots[longer]
                slots = self.base[before] + self.turns[self.starts[there] + depth - 1]
                assert (self.check[slots] == before).all()
            yield there, slots


def _shard_nodes(paths: list[Path], spine: int) -> pa.RecordBatch:
    """All nodes of a shard: finished ones, and those on its edges as two spines with what is theirs alone."""
    lengths = np.array([len(path.words) for path in paths])
    starts = np.cumsum(lengths) - lengths
    _, turns = np.unique(np.frombuffer(b"".join(path.turns for path in paths), f"S{KEY_BYTES}"), return_inverse=True)
    trie = DoubleArray(turns, starts, lengths)
    size = len(trie.check)
    convs, first = np.array([path.convs for path in paths]), np.array([path.first for path in paths])
    words_of = np.array([n for path in paths for n in path.words], np.int64)
    depths, words, n_convs, children, leaves, spared = np.zeros((6, size), np.int64)
    conv_ids, ends = np.full(size, np.iinfo(np.int64).max), np.full(size, -1)
    levels, edges = [], ([], [])
    for depth, (there, slots) in enumerate(trie.walk()):
        np.add.at(n_convs, slots, convs[there])
        np.minimum.at(conv_ids, slots, first[there])
        ended = lengths[there] == depth
        ends[slots[ended]] = there[ended]
        if depth:
            words[slots] = words_of[starts[there] + depth - 1]
        levels.append(np.unique(slots))
        depths[levels[-1]] = depth
        for edge, path in zip(edges, (0, len(paths) - 1), strict=True):
            if lengths[path] >= depth:
                edge.append(slots[np.searchsorted(there, path)])
    shared = np.zeros(size, bool)
    shared[edges[0] + edges[1]] = True
    for level in reversed(levels[1:]):
        own = level[~shared[level]]
        leaves[own] += children[own] == 0
        spared[own] += (n_convs[own] - 1) * words[own]
        for total, part in ((children, 1), (leaves, leaves[own]), (spared, spared[own])):
            np.add.at(total, trie.check[own], part)

    keys: dict[int, bytes] = {}
    for edge, path in zip(edges, (paths[0], paths[-1]), strict=True):
        digest = hashlib.md5(usedforsecurity=False)
        for depth, slot in enumerate(edge):
            digest.update(path.turns[(depth - 1) * KEY_BYTES : depth * KEY_BYTES] if depth else b"")
            keys[slot] = digest.copy().digest()
    own = np.concatenate(levels)
    own = own[~shared[own]]
    new = [depth >= len(edges[0]) or edges[0][depth] != slot for depth, slot in enumerate(edges[1])]
    slots = np.concatenate([own, edges[0], edges[1]]).astype(np.int64)
    counted = np.append(np.ones(len(own) + len(edges[0]), bool), new)
    spines = [None] * len(own) + [spine] * len(edges[0]) + [spine + 1] * len(edges[1])
    inner = [False] * len(own) + [depth + 1 < len(edge) for edge in edges for depth in range(len(edge))]
    parents = trie.check[slots]
    columns = [
        pa.array(spines, pa.int64()), pa.array(inner), pa.array([keys.get(s) for s in slots.tolist()], pa.binary()), pa.array([keys.get(p) for p in parents.tolist()], pa.binary()),
        pa.array(words[slots]), pa.array(conv_ids[slots]), pa.array(depths[slots]), pa.array(conv_ids[parents]),
        *(pa.array(np.where(counted, values[slots], 0)) for values in (n_convs, children, leaves, spared)),
        pa.array([paths[e].ends if e >= 0 else None for e in ends[slots].tolist()], pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in NODES.split(", ")])


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the ordered paths of a task into shards."""
    shard, turns, spine = [], 0, TaskContext.get().partitionId() << 32
    for path in _paths(batches):
        shard.append(path)
        turns += len(path.words) + 1
        if turns >= SHARD_TURNS:
            yield _shard_nodes(shard, spine)
            shard, turns, spine = [], 0, spine + 2
    if shard:
        yield _shard_nodes(shard, spine)


def merge_spines(spines: DataFrame) -> DataFrame:
    """The nodes on the edges of shards, each once, with the totals of everything below them.

    Each node belongs to one of its spines.  What a spine's own nodes have is summed from below, and
    the sums of all spines through a node are its total.  There are two spines to a shard.
    """
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = spines.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.min("spine").alias("owner"), F.max("inner").alias("inner")
    )
    down = Window.partitionBy("spine").orderBy("depth")
    below = Window.partitionBy("spine").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = (F.col("spine") == F.col("owner")).cast("long")
    leaf = (~F.col("inner") & (F.col("n_children") == 0)).cast("long")
    rows = spines.select("spine", "depth", "key").join(merged, "key").select(
        "key", "depth", "conv_id", F.lag("conv_id").over(down).alias("parent_conv_id"), "n_convs", "n_children", "ends_sha256",
        F.lead(own, 1, 0).over(down).alias("shared_children"),
        F.sum(own * (F.col("n_leaves") + leaf)).over(below).alias("n_leaves"),
        F.sum(own * (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"))).over(below).alias("saved_tokens"),
    )
    return rows.groupBy("key", "depth", "conv_id", "parent_conv_id", "n_convs", "ends_sha256").agg(
        (F.first("n_children") + F.sum("shared_children")).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root, which has none.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are in the order of ``turn``,
    null first, then of ``role`` and of a hash of the text.  A null role or text is empty, and a
    repeated row is a turn of its own.  Rows without ``conv_id`` are left out.  ``conversations``
    may name further ``conv_id``, also of conversations without turns.  A conversation's turns, 30
    bytes each, have to fit into a task.

    Columns: ``conv_id``, the least of the conversations that begin so (``n_convs``); ``depth``;
    ``parent_conv_id``; ``n_children``; ``n_leaves`` below or at the node; ``saved_tokens``, the words
    that need no second encoding if every node below or at it is encoded once; and ``ends_sha256``, of the
    ids, joined by commas, of the conversations that end there.  Without conversations there is no row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), key.alias("key"), words.alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    rows = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = rows.select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.words").alias("words"))
    part = F.floor(F.col("conv_id") / IDS_AT_ONCE)
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = paths.groupBy("path", "words", part.alias("part")).agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), ids.alias("ids"))
    parts = saved(parts.select("path", "words", "n", "first", "ids"), "conversation-paths")
    nodes = saved(parts.repartitionByRange("path").sortWithinPartitions("path", "first").mapInArrow(_tries, NODES), "conversation-nodes")
    shared = saved(merge_spines(nodes.where("spine IS NOT NULL")), "conversation-spines")
    own = nodes.where("spine IS NULL").join(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent")), "parent_key", "left")
    own = own.withColumn("parent_conv_id", F.coalesce("shared_parent", "parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")]
    return own.select(columns).union(shared.select(columns))
