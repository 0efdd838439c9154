"""Merges conversations that begin alike into a trie of their turns.

A turn is known by the hash and size of its role and text, so a conversation is
a short string of fixed-length turn ids, and one that begins like another has
its ids as a prefix. Equal conversations are counted first. The rest is a burst
trie: all conversations start in one container; a container that holds too many
is burst by the next bytes of the next turn id, as often as needed, and what all
of it shares becomes the head of the new containers. Spark deals the containers
to tasks, where each is sorted and swept once into nodes. Nodes in the heads are
shared by many containers, which hand them one summary row each; these rows are
conversations of a much smaller trie that is built in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tifo.session import ensure_checkpoint_dir

#: Bytes of a turn id: the MD5 hash of role and text, and the text's bytes.
TURN = 20
#: Different conversations that a container holds before it bursts.
CONTAINER = 1024
#: Containers that can burst in one round, at most; containers grow with the input to keep to it.
BURSTS = 1 << 16
#: Ids of conversations that are hashed as one piece of text.
ID_RANGE = 4096

_COUNTS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_SWEPT = f"path binary, node binary, parent binary, parent_conv_id long, depth long, shared boolean, {_COUNTS}"
_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


@dataclass(slots=True)
class _Node:
    """A node on the path that is being swept, with what its subtree holds so far."""

    hash: object
    size: int
    depth: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    shared: bool = False
    below: list[list] = field(default_factory=list)

    def add(self, conv_id: int, n_convs: int, n_children: int, n_leaves: int, saved: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved

    @property
    def counts(self) -> tuple[int | None, int, int, int, int]:
        return self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id and its turn ids end to end (path).

    Turns are ordered by `turn`, null first, and those of equal number by their
    hash. Null roles and texts are empty; rows without a conv_id are left out.
    `conversations` may name conversations (conv_id) that have no turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    size = F.octet_length(text)
    turn = F.concat(F.md5(F.concat_ws(":", F.length(role), role, text)), F.lpad(F.hex(size), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long").alias("turn"), turn.alias("id")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join(F.transform("t", lambda t: t["id"]), "")).alias("path"))


def _burst(items: DataFrame, container: int) -> tuple[DataFrame, bool]:
    """Adds `cut`, the bytes of a path that are its container's head, so that few containers hold over `container` rows."""
    items, burst = items.withColumn("cut", F.lit(0)), False
    limit = max(container, items.count() // BURSTS)
    shared = F.udf(lambda low, high: len(commonprefix([bytes(low), bytes(high)])) + 1, "int")
    while True:
        items = items.withColumn("head", F.expr("substring(path, 1, cut)"))
        full = items.groupBy("head").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high")).where(F.col("n") > limit)
        # Fewer than BURSTS rows, as each stands for more than a BURSTS-th of the items.
        full = full.select("head", shared("low", "high").alias("next")).checkpoint()
        if full.isEmpty():
            return items, burst
        burst = True
        joined = items.join(F.broadcast(full), "head", "left")
        items = joined.withColumn("cut", F.coalesce("next", "cut")).drop("next", "head").checkpoint()


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each container from its sorted rows, and one summary row (with a path) for the node that its head ends in."""
    rows: list[list] = []
    names = [c.split()[0] for c in _SWEPT.split(", ")]
    kinds = [pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()] + [pa.int64()] * 5

    def flush() -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        out = pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names=names)
        rows.clear()
        return out

    head, path, open_ = None, b"", []

    def close() -> None:
        """Ends the deepest open node; its row waits until its parent's smallest member is known."""
        node, parent = open_.pop(), open_[-1]
        node.n_leaves = node.n_leaves if node.n_children else 1
        node.saved += (node.n_convs - 1) * node.size
        for row in node.below:
            row[3] = node.conv_id
        rows.extend(node.below)
        row = [None, node.hash.digest(), None, None, node.depth, node.shared, *node.counts]
        if len(open_) > 1:
            parent.below.append(row)
        else:
            row[2] = parent.hash.digest()
            rows.append(row)
        parent.add(node.conv_id, node.n_convs, 1, node.n_leaves, node.saved)

    def finish() -> None:
        while len(open_) > 1:
            close()
        if open_:
            top = open_.pop()
            rows.append([path[: top.depth * TURN], None, None, None, top.depth, True, *top.counts])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("path", "head", *_COUNTS.replace(" long", "").split(", "))]
        for new, new_head, *counts in zip(*columns, strict=True):
            if new_head != head:
                finish()
                depth = len(new_head) // TURN
                head, path = new_head, new[: depth * TURN]
                open_.append(_Node(hashlib.md5(path), 0, depth))
            same = open_[0].depth
            while same < open_[-1].depth and path[same * TURN : (same + 1) * TURN] == new[same * TURN : (same + 1) * TURN]:
                same += 1
            while open_[-1].depth > same:
                close()
            for depth in range(same, len(new) // TURN):
                turn = new[depth * TURN : (depth + 1) * TURN]
                key = open_[-1].hash.copy()
                key.update(turn)
                open_.append(_Node(key, int.from_bytes(turn[16:], "big"), depth + 1))
            path = new
            open_[-1].add(*counts)
            open_[-1].shared |= counts[2] > 0
            if len(rows) >= 10_000:
                yield flush()
    finish()
    yield flush()


def trie_nodes(paths: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row per distinct beginning of the conversations in `paths` (conv_id, path), the empty one included.

    Columns: node (its key, the MD5 hash of its path), conv_id (smallest member),
    depth, parent_conv_id, n_convs, n_children, n_leaves and saved_tokens, the
    bytes of text in its subtree that need no second copy. No conversations give
    no nodes. `paths` is read once; a conversation is one row of 20 bytes a turn.
    """
    ensure_checkpoint_dir(paths.sparkSession)
    zero = F.lit(0).cast("long")
    items = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    items = items.select("path", "conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens")).checkpoint()
    levels, burst = [], True
    while burst:
        items, burst = _burst(items, container)
        swept = items.drop("cut").repartition("head").sortWithinPartitions("path").mapInArrow(_sweep, _SWEPT).checkpoint()
        levels.append(swept.where("path is null"))
        sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
        items = swept.where("path is not null").groupBy("path").agg(F.min("conv_id").alias("conv_id"), *sums).checkpoint()
    root = items.select(
        F.unhex(F.md5("path")).alias("node"),
        F.lit(None).cast("binary").alias("parent"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        zero.alias("depth"),
        F.lit(True).alias("shared"),
        *[F.greatest(c, F.lit(1)).alias(c) if c == "n_leaves" else c for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    nodes = root
    for level in levels:
        nodes = nodes.unionByName(level.drop("path"))
    # Nodes right below a head learn of its smallest member here; there is one such head for each burst, at most.
    heads = root
    for level in levels[1:]:
        heads = heads.unionByName(level.drop("path").where("shared"))
    heads = F.broadcast(heads.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above")))
    return nodes.join(heads, "parent", "left").select("node", *[F.coalesce(c, "_above").alias(c) if c == "parent_conv_id" else c for c in _COLUMNS])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 hash of each node's ids from pieces of text in order; only the hash so far is kept."""
    last, total, first = None, None, True
    for batch in batches:
        done = []
        for node, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if node != last:
                if last is not None:
                    done.append((last, total.hexdigest()))
                last, total, first = node, hashlib.sha256(), True
            total.update((text if first else "," + text).encode())
            first = False
        yield pa.record_batch({"node": pa.array([n for n, _ in done], pa.binary()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if last is not None:
        yield pa.record_batch({"node": pa.array([last], pa.binary()), "ends_sha256": pa.array([total.hexdigest()])})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """The nodes of all conversations (conv_id, turn, role, text) and a hash of the conversations that end in each.

    ends_sha256 is the SHA-256 hash of their ids, ascending and joined by commas.
    See conversation_paths for odd rows and trie_nodes for the other columns.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    paths = conversation_paths(turns, conversations).checkpoint()
    ends = paths.groupBy(F.unhex(F.md5("path")).alias("node"), F.floor(F.col("conv_id") / ID_RANGE).alias("part"))
    ends = ends.agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = ends.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(_digests, "node binary, ends_sha256 string")
    out = trie_nodes(paths, container).join(ends, "node", "left")
    return out.select(*_COLUMNS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
