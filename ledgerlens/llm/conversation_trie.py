"""The prefix trie of conversations: which opening turns they share, and what storing those once saves.

Each node stands for a sequence of turns that at least one conversation starts
with. Conversations are dealt out in shards of bounded size. A shard indexes
its turns vertically: for each position and turn, a bitset of the conversations
that have this turn there. The children of a node come from intersecting its
bitset with those of the next position, depth first; the number of set bits
counts the members, and the lowest one is the member with the smallest id.

The same node may come up in many shards, so that no shard has to hold a
beginning that a third of all conversations share; one aggregation over the
nodes' keys brings them together.

Sums over subtrees need no walk down the whole trie. Every node belongs to its
smallest member, and what a conversation owns is always the end of its path.
The subtree of a node is thus the rest of its owner's path and all that its
other members own.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Conversations of one shard.
SHARD = 4096
#: Turns of one row; longer conversations take several, each going on where the one before ended.
ROW_TURNS = 64
#: Key of the root.
ROOT = 1
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()


def next_key(key: int, mark: int) -> int:
    """The key of the node that the turn ``mark`` leads to, a signed 64-bit number."""
    x = ((key ^ mark) * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF
    x = ((x ^ (x >> 32)) * 0xD6E8FEB86659FD93) & 0xFFFFFFFFFFFFFFFF
    x ^= x >> 32
    return x - (x >> 63 << 64)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, start, depth, marks, words, end``: each conversation as one row, or as one for every ``ROW_TURNS`` turns.

    ``start`` is the key of the node at ``depth`` that the row's first turn
    follows, ``end`` that of the conversation's last turn, in its last row
    only. Turns stream through in order, however many a conversation has.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("mark"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("words"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = (
        rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "mark").drop("turn")
    )

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("start", pa.int64()), ("depth", pa.int64()), ("marks", pa.list_(pa.int64())), ("words", pa.list_(pa.int64())), ("end", pa.int64())])
        own = None
        for batch in batches:
            done = []
            for conv_id, mark, words in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if own is None or own["conv_id"] != conv_id:
                    if own:
                        done.append(own | {"end": key})
                    key, own = ROOT, {"conv_id": conv_id, "start": ROOT, "depth": 0, "marks": [], "words": []}
                if mark is None:  # the conversation as such, not a turn
                    continue
                if len(own["marks"]) == ROW_TURNS:
                    done.append(own | {"end": None})
                    own = {"conv_id": conv_id, "start": key, "depth": own["depth"] + ROW_TURNS, "marks": [], "words": []}
                own["marks"].append(mark)
                own["words"].append(words)
                key = next_key(key, mark)
            yield pa.RecordBatch.from_pylist(done, schema)
        if own:
            yield pa.RecordBatch.from_pylist([own | {"end": key}], schema)

    schema = "conv_id long, start long, depth long, marks array<long>, words array<long>, end long"
    return stored(ordered.select(F.col("conv_id").cast("long"), "mark", "words").mapInArrow(paths, schema), "conversation-paths")


class Shard:
    """A vertical index of some rows of conversations; bits stand for rows, in order of ``conv_id``."""

    def __init__(self, rows: list[dict]):
        self.rows = sorted(rows, key=lambda r: r["conv_id"])
        self.starts: dict[tuple[int, int], int] = defaultdict(int)
        self.having: dict[tuple[int, int], int] = defaultdict(int)
        self.longer: dict[int, int] = defaultdict(int)
        self.ended: dict[int, int] = defaultdict(int)
        for i, row in enumerate(self.rows):
            bit = 1 << i
            self.starts[row["start"], row["depth"]] |= bit
            for position, mark in enumerate(row["marks"]):
                self.having[position, mark] |= bit
                self.longer[position] |= bit
            if row["end"] is not None:
                self.ended[len(row["marks"])] |= bit

    def nodes(self) -> Iterator[tuple[dict, int]]:
        """Each node of the shard with the bitset of its members."""
        for (start, depth), members in self.starts.items():
            if start == ROOT and depth == 0:
                yield {"node": ROOT, "parent": None, "depth": 0, "words": 0, "n_ends": (members & self.ended[0]).bit_count()}, members
            open_nodes = [(start, 0, members)]
            while open_nodes:
                key, position, members = open_nodes.pop()
                left = members & self.longer[position]
                while left:
                    first = self.rows[(left & -left).bit_length() - 1]
                    mark = first["marks"][position]
                    child = left & self.having[position, mark]
                    left ^= child
                    node = next_key(key, mark)
                    ends = (child & self.ended[position + 1]).bit_count()
                    yield {"node": node, "parent": key, "depth": depth + position + 1, "words": first["words"][position], "n_ends": ends}, child
                    open_nodes.append((node, position + 1, child))


def shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Shard]:
    for batch in batches:
        for at in range(0, len(batch), size):
            yield Shard(batch.slice(at, size).to_pylist())


def neighbours(paths: DataFrame) -> DataFrame:
    """``paths`` ordered so that rows with the same beginning are close; large groups of copies spread over several partitions."""
    key = ["start", F.get("marks", F.lit(0)), F.get("marks", F.lit(1)), "conv_id"]
    return paths.repartitionByRange(*key).sortWithinPartitions(*key)


def trie_nodes(paths: DataFrame) -> DataFrame:
    """``node, parent, depth, words, conv_id, n_convs, n_ends`` of every node; ``conv_id`` is its smallest member."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, SHARD):
            rows = [node | {"conv_id": shard.rows[(x & -x).bit_length() - 1]["conv_id"], "n_convs": x.bit_count()} for node, x in shard.nodes()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.int64()) for c in columns]))

    columns = ("node", "parent", "depth", "words", "n_ends", "conv_id", "n_convs")
    parts = neighbours(paths).mapInArrow(found, ", ".join(f"{c} long" for c in columns))
    same, least, sums = ("parent", "depth", "words"), ("conv_id",), ("n_convs", "n_ends")
    return stored(
        parts.groupBy("node").agg(*(F.min(c).alias(c) for c in same + least), *(F.sum(c).alias(c) for c in sums)), "conversation-nodes"
    )


def subtree_sums(paths: DataFrame, nodes: DataFrame, measures: list[str]) -> DataFrame:
    """``node`` and, for each of the ``measures`` of ``nodes``, its sum over the node and all below it."""
    to_end = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own = nodes.select("node", *(F.sum(m).over(to_end).alias(f"own_{m}") for m in measures))
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"), *(F.sum(m).alias(m) for m in measures))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, SHARD):
            since = np.array([r["owned_from"] for r in shard.rows])
            amounts = np.array([[r[m] for m in measures] for r in shard.rows])
            size, rows = (len(since) + 7) // 8, []
            for node, members in shard.nodes():
                bits = np.unpackbits(np.frombuffer(members.to_bytes(size, "little"), np.uint8), count=len(since), bitorder="little")
                others = (bits == 1) & (since > node["depth"])
                rows.append((node["node"], *amounts[others].sum(axis=0).tolist()))
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)], names=["node", *measures])

    # What a conversation owns counts wherever it is a member, so every row of it knows the sum.
    weighed = paths.join(owned, "conv_id", "left").fillna(0, measures).fillna(0, ["owned_from"])
    parts = neighbours(weighed).mapInArrow(found, ", ".join(f"{c} long" for c in ("node", *measures)))
    others = parts.groupBy("node").agg(*(F.sum(m).alias(m) for m in measures))
    return own.join(others, "node").select("node", *((F.col(f"own_{m}") + F.col(m)).alias(m) for m in measures))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and ``node, conv_id`` for the node at which each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``. Turns go by ``turn``, nulls
    first; turns with the same number are put in an order that depends on
    their content alone. A null role or text counts as empty, and rows without
    a ``conv_id`` are left out. ``conversations`` may name further ones that
    have no turns; these end at the root. Without any conversation there is no root.

    Nodes have ``node, parent, parent_conv_id, depth, conv_id`` (smallest
    member), ``n_convs, n_ends, n_children, n_leaves`` (in the subtree), and
    ``saved_tokens``: the words that need not be stored again if conversations
    share the subtree's turns.
    """
    paths = conversation_paths(turns, conversations)
    nodes = trie_nodes(paths)
    measured = nodes.select(
        "*",
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        (F.col("n_convs") == F.col("n_ends")).cast("long").alias("n_leaves"),
    )
    sums = subtree_sums(paths, measured, ["saved_tokens", "n_leaves"])
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    described = nodes.join(parents, "parent", "left").join(sums, "node").join(children, "node", "left").fillna(0, ["n_children"])
    return described.drop("words"), paths.where("end IS NOT NULL").select(F.col("end").alias("node"), "conv_id")


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of the ids of the conversations that end at a node, in order, joined by commas.

    The ids stream through in order, so that any number may end at one node.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            nodes, ids = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            done = []
            breaks = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1).tolist(), len(nodes)]
            for start, end in zip(breaks, breaks[1:]):
                if start == end:
                    continue
                part = ",".join(map(str, ids[start:end])).encode()
                if nodes[start] == node:
                    digest.update(b"," + part)
                else:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = int(nodes[start]), hashlib.sha256(part)
            yield rows(done)
        if digest:
            yield rows([(node, digest.hexdigest())])

    def rows(done: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([x[0] for x in done], pa.int64()), pa.array([x[1] for x in done], pa.string())], names=["node", "ends_sha256"])

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(digests, "node long, ends_sha256 string")


def trie_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes with a digest of the conversations that end at each."""
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return nodes.join(end_digests(ends), "node", "left").select(*columns, F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)).alias("ends_sha256"))
