"""The tree of conversations that begin with the same turns.

A node stands for a sequence of first turns, and its members are the conversations that
begin with it. The conversations are sorted by their turns, so that those of a node stand
next to each other, and cut into blocks. In a block the edges between neighbours, taken from
the longest common beginning to the shortest, join groups of conversations, and each join
makes a node where they part (a union-find forest).

What a block can't finish are the nodes that it shares with the blocks beside it. It sends
its part of them, and the parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from order_advisor.sources.writers import checkpoint, stage_new

#: Bytes that stand for a turn.
STEP = 16
#: A block ends with the conversation that brings it to this many turns.
BLOCK_TURNS = 1 << 15
#: The ids of equal conversations are packed in ranges of 2 to this power.
ID_RANGE = 16
#: Tasks that the children of one shared node are spread over.
SPREAD = 32

_NODES = (
    "node_id binary, parent_id binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_chars bigint, ends_sha256 string"
)
_NAMES = [field.split()[0] for field in _NODES.split(", ")]
_ARROW_NODES = pa.schema([
    ("node_id", pa.binary()), ("parent_id", pa.binary()), *((name, pa.int64()) for name in _NAMES[2:-1]), ("ends_sha256", pa.string()),
])


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, its turns as one binary value, and the lengths of their texts in ``sizes``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    told = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.select(
        "conv_id", F.struct("turn", role.alias("role"), F.substring(told, 1, 2 * STEP).alias("step"), F.length(text).alias("size")).alias("turn")
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.step", "")).alias("steps"), F.col("turns.size").alias("sizes"))


def common_turns(a: bytes, b: bytes) -> int:
    """The number of first turns that two conversations share."""
    n = 0
    while (n + 1) * STEP <= min(len(a), len(b)) and a[n * STEP : (n + 1) * STEP] == b[n * STEP : (n + 1) * STEP]:
        n += 1
    return n


def _prefix_ids(steps: bytes, depth: int) -> list[bytes]:
    """An identifier for each beginning of up to ``depth`` turns."""
    made, ids = hashlib.blake2b(digest_size=STEP), []
    for n in range(depth + 1):
        made.update(steps[(n - 1) * STEP : n * STEP] if n else b"")
        ids.append(made.digest())
    return ids


class Block:
    """Different conversations next to each other in sorted order, and their forest.

    ``before`` and ``after`` are the turns that the first and the last one share with the
    conversation beyond; -1 where there is none, so that even the root ends there.
    """

    def __init__(self, before: int):
        self.before = before
        self.steps: list[bytes] = []
        self.sizes: list[list[int]] = []
        self.n_convs: list[int] = []
        self.least: list[int] = []
        self.ends: list[str | None] = []
        self.turns = 0

    def add(self, steps: bytes, sizes: list[int]) -> None:
        self.steps.append(steps)
        self.sizes.append(sizes)
        self.n_convs.append(0)
        self.turns += len(sizes)

    def nodes(self, after: int) -> pa.RecordBatch:
        count, before = len(self.steps), self.before
        edges = [common_turns(a, b) for a, b in zip(self.steps, self.steps[1:])] + [after]
        depth = [len(sizes) for sizes in self.sizes]
        # Of each node: its first and last conversation, children that begin here, childless
        # nodes below, and characters saved below.
        first, last = list(range(count)), list(range(count))
        children, saved = [0] * count, [0] * count
        leaves = [int(edge < turns) for edge, turns in zip(edges, depth)]
        n_convs, least, ends = self.n_convs, self.least, self.ends
        ids_before, ids_after = _prefix_ids(self.steps[0], before), _prefix_ids(self.steps[-1], after)
        rows: list[list] = []
        under: list[tuple[int, int]] = []  # rows and the nodes that are their parents

        def shared_id(node: int, level: int) -> bytes | None:
            """The identifier of a node that goes on in another block."""
            if first[node] == 0 and level <= before:
                return ids_before[level]
            return ids_after[level] if last[node] == count - 1 and level <= after else None

        def close(node: int, above: int) -> bool:
            """List a node and those that only lead to it, down from depth ``above``; tells
            whether the top one begins in this block."""
            sizes, n, least_id, begins = self.sizes[first[node]], n_convs[node], least[node], False
            n_children = children[node]
            for level in range(depth[node], above, -1):
                begins = first[node] != 0 or level > before
                if level:
                    saved[node] += (n - begins) * sizes[level - 1]
                parent_id = shared_id(node, level - 1) if level - 1 > above else None
                rows.append([
                    shared_id(node, level), parent_id, least_id, level, least_id if parent_id is None and level else None, n,
                    n_children, leaves[node], saved[node], ends[node] if level == depth[node] else None,
                ])
                n_children = int(begins)
            return begins

        group, top = list(range(count)), list(range(count))

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        def attach(node: int, child: int) -> None:
            children[node] += close(child, depth[node])
            under.append((len(rows) - 1, node))
            n_convs[node] += n_convs[child]
            least[node] = min(least[node], least[child])
            leaves[node] += leaves[child]
            saved[node] += saved[child]
            last[node] = max(last[node], last[child])

        for i in sorted(range(count - 1), key=lambda i: -edges[i]):
            left, right = find(i), find(i + 1)
            node = top[left]
            if depth[node] > edges[i]:
                child, node = node, len(depth)
                for values, value in ((depth, edges[i]), (first, first[child]), (last, last[child]), (children, 0), (saved, 0),
                                      (leaves, 0), (n_convs, 0), (least, least[child]), (ends, None)):
                    values.append(value)
                attach(node, child)
            attach(node, top[right])
            group[right] = left
            top[left] = node
        close(top[find(0)], -1)
        for row, node in under:
            rows[row][1] = shared_id(node, depth[node])
            rows[row][4] = least[node] if rows[row][1] is None else None
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _ARROW_NODES)], schema=_ARROW_NODES)


def _borders(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition with rows, the turns that its first and its last conversation share
    with the one beyond. Two numbers for each partition."""

    def ends(batches):
        found = [batch["steps"][i].as_py() for batch in batches if batch.num_rows for i in (0, batch.num_rows - 1)]
        if found:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "first": [found[0]], "last": [found[-1]],
            })

    @F.arrow_udf("int")
    def shared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([-1 if x is None or y is None else common_turns(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int32())

    order = Window.orderBy("part")
    beside = ordered.select("steps").mapInArrow(ends, "part int, first binary, last binary").select(
        "part", "first", "last", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next")
    )
    return {r.part: (r.before, r.after) for r in beside.select("part", shared("previous", "first").alias("before"), shared("last", "next").alias("after")).collect()}


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``), from the root without turns to whole conversations.

    A node has the least ``conv_id`` of its members, its ``depth`` in turns, the
    ``parent_conv_id``, and counts of members (``n_convs``), children and childless nodes at
    or below it. ``saved_chars`` are the characters that needn't be processed again when each
    node at or below it is processed once for all its members. ``ends_sha256`` is a digest of
    the ids, in order and with commas, of the members that have no more turns.

    Turns are ordered by ``turn``, null first, then by role and by a hash of the text. Null
    roles and texts are empty, and rows without ``conv_id`` are left out. ``conversations``
    (``conv_id``) can list conversations that have no turns. Without any conversation there
    is no node. Texts are hashed where they are, whatever their length; the hashes of a
    conversation have to fit into a row.
    """
    sequences = turn_sequences(turns, conversations)
    packed = stage_new(
        sequences.groupBy("steps", F.shiftright("conv_id", ID_RANGE).alias("range")).agg(
            F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("least"),
            F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"),
        ), "turn-sequences",
    )
    # Both passes below must see the same partitions.
    ordered = checkpoint(packed.repartitionByRange("steps").sortWithinPartitions("steps", "range"))
    borders = _borders(ordered)

    def forest(batches) -> Iterator[pa.RecordBatch]:
        before, after = borders.get(TaskContext.get().partitionId(), (-1, -1))
        block, ids = Block(before), None
        for batch in batches:
            for row in batch.to_pylist():
                if not block.steps or row["steps"] != block.steps[-1]:
                    if block.steps:
                        block.ends.append(ids.hexdigest())
                    if block.turns >= BLOCK_TURNS:
                        shared = common_turns(block.steps[-1], row["steps"])
                        yield block.nodes(shared)
                        block = Block(shared)
                    block.add(row["steps"], row["sizes"])
                    block.least.append(row["least"])
                    ids = hashlib.sha256(row["ids"].encode())
                else:
                    ids.update(f",{row['ids']}".encode())
                block.n_convs[-1] += row["n"]
                block.least[-1] = min(block.least[-1], row["least"])
        if block.steps:
            block.ends.append(ids.hexdigest())
            yield block.nodes(after)

    made = stage_new(ordered.mapInArrow(forest, _NODES), "trie-nodes")
    shared = stage_new(
        made.where("node_id is not null").groupBy("node_id").agg(
            F.max("parent_id").alias("parent_id"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
            F.lit(None).cast("bigint").alias("parent_conv_id"),
            *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_chars")), F.max("ends_sha256").alias("ends_sha256"),
        ), "shared-nodes",
    )
    nodes = made.where("node_id is null").unionByName(shared)
    parents = shared.select(
        F.col("node_id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    )
    below = nodes.where("parent_id is not null").drop("parent_conv_id").withColumn("part", F.pmod(F.hash("conv_id"), F.lit(SPREAD)))
    found = nodes.where("parent_id is null").unionByName(below.join(parents, ["parent_id", "part"]).drop("part"))
    return found.select(*_NAMES[2:-1], F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
