"""The trie of conversation beginnings: which turns many conversations share, and what encoding them once saves.

A turn's id is 16 bytes, and a conversation is the ids of its turns in order,
as one binary value. Values that share a beginning are neighbours when sorted.
The trie is built as a burst trie: all conversations start in one container
below the root. A container with too many is burst: its conversations move to
containers one level down, by their next turn. The others are sorted, each by
one task, and swept once for the nodes below their head. Only heads that were
burst, few by construction, need their totals put together across tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.storage import staged

#: Bytes of a turn's id: a hash of role and text, then the number of characters of the text.
ID_BYTES = 16
LENGTH_BYTES = 4
#: Different conversations that a container holds before it bursts, and the most heads that burst on one level.
CONTAINER = 1 << 12
HEADS = 1 << 16
#: Conversation ids that are joined into one piece of text, and rows that leave a task together.
JOINED_IDS = 1 << 14
BATCH = 1 << 12

NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, head binary"
)


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: the ids of each conversation's turns, in order, as one binary value.

    Turns are ordered by ``turn``, null first, and those with the same number by
    their id; repeated rows count as turns of their own. A null role or text
    counts as empty. Rows without a ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    name = F.concat(
        F.substring(digest, 1, 2 * (ID_BYTES - LENGTH_BYTES)), F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0")
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", name.alias("id"))))
    return (
        turns.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.unhex(F.array_join(F.transform(ordered, lambda turn: turn["id"]), "")).alias("turns"))
    )


def first_turns(turns: Column, count: Column) -> Column:
    """The ids of the first ``count`` turns, or of all if there are fewer."""
    return F.substring(turns, F.lit(1), count * ID_BYTES)


def to_batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, BATCH):
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*part), types)], names=names)


def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), BATCH):
            yield from zip(*[column.to_pylist() for column in batch.slice(start, BATCH).columns])


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """Each different value of ``turns`` once, with ``n_convs``, the smallest ``conv_id`` and ``ends_sha256``,
    the checksum of the ascending ids, joined by commas.

    Sorting is spread over tasks also where most conversations are equal. A
    checksum has to read its ids in one go; what reaches that task is their text.
    """
    names = ["turns", "conv_id", "n_convs", "ids"]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.string()]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces():
            for turns, same in groupby(to_rows(batches), itemgetter(0)):
                for some in batched(same, JOINED_IDS):
                    yield turns, some[0][1], len(some), ",".join(str(conv_id) for _, conv_id in some)

        return to_batches(pieces(), names, types)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def wholes():
            for turns, pieces in groupby(to_rows(batches), itemgetter(0)):
                _, first, count, ids = next(pieces)
                ends = hashlib.sha256(ids.encode())
                for _, _, more, ids in pieces:
                    count += more
                    ends.update(b"," + ids.encode())
                yield turns, first, count, ends.hexdigest()

        return to_batches(wholes(), [*names[:3], "ends_sha256"], types)

    order = ["turns", "conv_id"]
    joined = sequences.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        join, "turns binary, conv_id long, n_convs long, ids string"
    )
    return joined.repartition("turns").sortWithinPartitions(*order).mapInArrow(
        digest, "turns binary, conv_id long, n_convs long, ends_sha256 string"
    )


def burst(sequences: DataFrame, container: int) -> tuple[DataFrame, DataFrame | None]:
    """Deal ``sequences`` into containers of at most ``container`` rows.

    Returns the rows with the ``depth`` of their container's head, and the heads
    that burst: ``head, conv_id, n_convs, ends_sha256``, or None if none did. There
    is one round for each turn that more than ``container`` conversations share.
    """
    settled, heads, depth = [], [], 0
    while True:
        rows = sequences.withColumn("head", first_turns(F.col("turns"), F.lit(depth)))
        ended = F.col("turns") == F.col("head")
        totals = rows.groupBy("head").agg(
            F.count(F.lit(1)).alias("rows"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
            F.max(F.when(ended, F.col("ends_sha256"))).alias("ends_sha256"),
        )
        large = staged(totals.filter(F.col("rows") > container).drop("rows"), "burst_heads")
        if large.isEmpty():
            settled.append(rows.withColumn("depth", F.lit(depth)))
            break
        few = F.broadcast(large.select("head"))  # at most HEADS, as each stands for more than container rows
        settled.append(rows.join(few, "head", "left_anti").withColumn("depth", F.lit(depth)))
        sequences = staged(rows.join(few, "head", "left_semi").filter(~ended).drop("head"), "burst_containers")
        heads.append(large)
        depth += 1
    return reduce(DataFrame.unionByName, settled), reduce(DataFrame.unionByName, heads) if heads else None


class Node:
    """A node whose subtree is being read."""

    def __init__(self, depth: int, characters: int):
        self.depth, self.characters = depth, characters
        self.conv_id, self.n_convs, self.n_leaves, self.saved, self.ends = None, 0, 0, 0, hashlib.sha256().hexdigest()
        self.children: list[tuple] = []

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two sequences have in common at their beginning."""
    turns, most = 0, min(len(one), len(other)) // ID_BYTES
    while turns < most and one[turns * ID_BYTES : (turns + 1) * ID_BYTES] == other[turns * ID_BYTES : (turns + 1) * ID_BYTES]:
        turns += 1
    return turns


def sweep(rows: Iterable[tuple[bytes, int, int, int, str]]) -> Iterator[tuple]:
    """The nodes of containers from their rows in order: ``turns, depth, conv_id, n_convs, ends_sha256``.

    Memory holds the nodes on the current path and the finished children of these.
    """
    path: list[Node] = []
    before = b""

    def close(keep: int) -> Iterator[tuple]:
        while len(path) > keep:
            node = path.pop()
            node.saved += (node.n_convs - 1) * node.characters
            for conv_id, depth, *rest in node.children:
                yield conv_id, depth, node.conv_id, *rest, None
            found = node.n_convs, len(node.children), node.n_leaves or 1, node.saved, node.ends
            if path:
                path[-1].add(node.conv_id, node.n_convs)
                path[-1].n_leaves += node.n_leaves or 1
                path[-1].saved += node.saved
                path[-1].children.append((node.conv_id, node.depth, *found))
            else:
                yield node.conv_id, node.depth, None, *found, before[: node.depth * ID_BYTES]

    for turns, top, conv_id, n_convs, ends in rows:
        yield from close(max(0, shared_turns(before, turns) + 1 - top))
        for depth in range(top + len(path), len(turns) // ID_BYTES + 1):
            end = depth * ID_BYTES
            path.append(Node(depth, int.from_bytes(turns[max(0, end - LENGTH_BYTES) : end])))
        path[-1].add(conv_id, n_convs)
        path[-1].ends = ends
        before = turns
    yield from close(0)


def head_nodes(tops: DataFrame, heads: DataFrame) -> DataFrame:
    """The burst ``heads`` and the nodes right below them (``tops``) as finished nodes."""
    heads = heads.withColumn("depth", (F.octet_length("head") / ID_BYTES).cast("long"))
    characters = F.conv(F.hex(F.substring("head", -LENGTH_BYTES, LENGTH_BYTES)), 16, 10).cast("long")
    own = heads.select(
        "head", F.lit(0).alias("n_leaves"), (F.when(F.col("depth") > 0, characters).otherwise(0) * (F.col("n_convs") - 1)).alias("saved"),
        F.col("depth").alias("last"),
    )
    parts = tops.select("head", "n_leaves", F.col("saved_tokens").alias("saved"), (F.col("depth") - 1).alias("last")).unionAll(own)
    sums = (
        parts.withColumn("level", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
        .groupBy(first_turns(F.col("head"), F.col("level").cast("int")).alias("head"))
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    parent = F.when(F.col("depth") > 0, first_turns(F.col("head"), (F.col("depth") - 1).cast("int")))
    children = (
        tops.select("head", "depth").unionAll(heads.select("head", "depth"))
        .groupBy(parent.alias("head")).agg(F.count(F.lit(1)).alias("n_children"))
    )
    nothing = F.lit(hashlib.sha256().hexdigest())
    finished = heads.join(sums, "head").join(children, "head").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    columns = [c for c in tops.columns if c != "parent_conv_id"]
    parents = F.broadcast(heads.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    return finished.select(columns).unionByName(tops.select(columns)).withColumn("parent", parent).join(parents, "parent", "left")


def prefix_trie(sequences: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row for each different beginning of the conversations ``conv_id, turns`` (see :func:`turn_sequences`).

    A node is the first ``depth`` turns of conversation ``conv_id``, the smallest
    that begins so; the root has depth 0. ``n_convs`` conversations begin so, of
    which those that end there have the checksum ``ends_sha256``. ``n_leaves``
    counts the ends of the subtree without further turns, and ``saved_tokens`` the
    characters that it saves to store each shared turn once. Equal conversations
    count each. An empty table has no node, not even a root.
    """
    distinct = staged(distinct_sequences(sequences), "prefix_trie")
    rows, heads = burst(distinct, max(container, distinct.count() // HEADS))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in NODES.split(", ")]
        return to_batches(sweep(to_rows(batches)), names, [pa.int64()] * 7 + [pa.string(), pa.binary()])

    containers = rows.select("turns", "depth", "conv_id", "n_convs", "ends_sha256").repartition(
        first_turns(F.col("turns"), F.col("depth"))
    )
    found = containers.sortWithinPartitions("turns").mapInArrow(nodes, NODES)
    if heads is not None:
        found = staged(found, "trie_nodes")
        inner = found.filter(F.col("head").isNull())
        found = inner.unionByName(head_nodes(found.filter(F.col("head").isNotNull()), heads).select(inner.columns))
    return found.drop("head")
