"""The tree of shared beginnings of conversations, built as a distributed burst trie.

A conversation is the sequence of its turns.  Each beginning has an id, the digest of the id one turn
shorter and of its last turn, so conversations share a beginning just where they share its id.  Equal
conversations are counted first and stand for one sequence.

All sequences start in one container.  A container of too many bursts: what its sequences share
becomes its head in the upper part of the trie, and the next turn deals them to new containers.  When
none is too large, every container is sorted and swept once: a sequence adds a node for each turn
beyond those that it shares with its neighbour.  The few upper nodes are summed from whole
containers.  However many conversations begin alike, no task holds more than a container at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.conversation_repair import sorted_groups
from loglens.operators.joins import broadcast_if_small
from loglens.plans.workspace import materialize

CONTAINER = 1_000
ROOT = b""
NOTHING = hashlib.sha256().hexdigest()

_SWEPT = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _paths(turns: DataFrame) -> DataFrame:
    """conv_id, the ids of all its beginnings (path) and the bytes of its texts (sizes)."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.select("conv_id", "turn", *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, path, sizes, id_type = None, [], [], None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([now], id_type), pa.array([path], pa.list_(pa.binary())), pa.array([sizes], pa.list_(pa.int64()))],
                                              names=["conv_id", "path", "sizes"])

        for conv_id, part, new in sorted_groups(batches):
            if new:
                if path:
                    yield row()
                now, path, sizes, id_type = conv_id, [], [], part.column(0).type
            for role, text in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                role, text = role.encode(), text.encode()
                before = path[-1] if path else ROOT
                path.append(hashlib.blake2b(b"%s%d:%s%s" % (before, len(role), role, text), digest_size=16).digest())
                sizes.append(len(text))
        if path:
            yield row()

    return ordered.mapInArrow(read, f"conv_id {kind}, path array<binary>, sizes array<long>")


def _ends(paths: DataFrame) -> DataFrame:
    """end (the last id), least conv_id, n, and the digest of the sorted ids of all equal conversations.

    The ids pass through one at a time, so a conversation may have any number of copies.
    """
    kind = paths.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, id_type = [], None

        def rows() -> pa.RecordBatch:
            kinds = (pa.binary(), id_type, pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays(
                [pa.array([x.hexdigest() if i == 3 else x for x in column], kinds[i]) for i, column in enumerate(zip(*found))],
                names=["end", "least", "n", "ends"])

        for end, part, new in sorted_groups(batches):
            ids = part.column(1).to_pylist()
            if new:
                if len(found) >= 10_000:
                    yield rows()
                    found = []
                id_type = part.column(1).type
                found.append([end, ids[0], 0, hashlib.sha256()])
            found[-1][3].update((b"," if found[-1][2] else b"") + ",".join(map(str, ids)).encode())
            found[-1][2] += len(ids)
        if found:
            yield rows()

    return (paths.select("end", "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
            .mapInArrow(read, f"end binary, least {kind}, n long, ends string"))


def burst(sequences: DataFrame, most: int) -> DataFrame:
    """``sequences`` (path, ...) dealt to containers of at most ``most``: adds depth and head, the id of
    the beginning that a container shares, and whether the sequence ended where its container burst."""
    waiting = sequences.withColumns({"depth": F.lit(0), "head": F.lit(ROOT), "ended": F.lit(False)})
    settled = []
    while True:
        large = waiting.groupBy("head").agg(F.count("*").alias("n"), F.min("path").alias("a"), F.max("path").alias("b")).where(F.col("n") > most)
        # Ids are equal up to the last shared turn and never after it.
        large = materialize(large.select("head", (F.size(F.array_intersect("a", "b")) + 1).alias("deeper")), "burst-heads")
        if large.isEmpty():
            settled.append(waiting)
            break
        moved = materialize(waiting.join(broadcast_if_small(large), "head", "left"), "burst-containers")
        settled.append(moved.where("deeper is null").drop("deeper"))
        ended = F.size("path") < F.col("deeper")
        depth = F.least("deeper", F.size("path"))
        moved = moved.where("deeper is not null").withColumns({"depth": depth, "ended": ended}).withColumn(
            "head", F.when(F.col("depth") > 0, F.get("path", F.col("depth") - 1)).otherwise(F.lit(ROOT))).drop("deeper")
        settled.append(moved.where("ended"))
        waiting = moved.where("not ended")
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def sweep(sequences: list[tuple], depth: int, head: bytes) -> list[list]:
    """The nodes of one container from its head down, the head first, for sorted ``sequences`` of
    (path, sizes, least, n, ends).

    A node is [id, least, depth, parent's least, n, children, leaves, saved, ends]; the parent of the head is left open.
    """
    nodes: list[list] = [[head, None, depth, None, 0, 0, 0, 0, NOTHING]]
    parents, own, line, before = [0], [sequences[0][1][depth - 1] if depth else 0], [0], []
    for path, sizes, least, n, ends in sequences:
        shared = depth
        while shared < len(path) and shared < len(before) and path[shared] == before[shared]:
            shared += 1
        del line[shared - depth + 1:]
        for at in range(shared, len(path)):
            parents.append(line[-1])
            own.append(sizes[at])
            line.append(len(nodes))
            nodes.append([path[at], None, at + 1, None, 0, 0, 0, 0, NOTHING])
        last = nodes[line[-1]]
        last[1], last[4], last[8] = least if last[1] is None else min(last[1], least), last[4] + n, ends
        before = path
    for at in range(len(nodes) - 1, -1, -1):  # children come after their parents
        node = nodes[at]
        node[6] = node[6] or 1
        node[7] += (node[4] - 1) * own[at]
        if at:
            parent = nodes[parents[at]]
            parent[1] = node[1] if parent[1] is None else min(parent[1], node[1])
            parent[4] += node[4]
            parent[5] += 1
            parent[6] += node[6]
            parent[7] += node[7]
    for node, parent in zip(nodes[1:], parents[1:]):
        node[3] = nodes[parent][1]
    return nodes


def _swept(containers: DataFrame) -> DataFrame:
    """All nodes of all containers; that of a head has the ids and sizes above it as ``path`` and ``sizes``."""
    id_type = containers.schema["least"].dataType.simpleString()
    ordered = (containers.select("head", "depth", "path", "sizes", "least", "n", "ends").repartition("head")
               .sortWithinPartitions("head", "path"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, key, kind = [], None, None

        def done() -> pa.RecordBatch:
            head, depth = key
            nodes = sweep(rows, depth, head)
            kinds = (pa.binary(), kind, pa.int64(), kind, *[pa.int64()] * 4, pa.string())
            above = [[rows[0][i][:depth]] + [None] * (len(nodes) - 1) for i in (0, 1)]
            return pa.RecordBatch.from_arrays(
                [*(pa.array(x, k) for x, k in zip(zip(*nodes), kinds)), pa.array(above[0], pa.list_(pa.binary())), pa.array(above[1], pa.list_(pa.int64()))],
                names=[*_SWEPT, "path", "sizes"])

        for head, part, new in sorted_groups(batches):
            if new:
                if rows:
                    yield done()
                rows, key, kind = [], (head, part.column(1)[0].as_py()), part.column(4).type
            rows += zip(*(part.column(i).to_pylist() for i in range(2, 7)))
        if rows:
            yield done()

    return ordered.mapInArrow(read, f"node binary, conv_id {id_type}, depth long, parent_conv_id {id_type}, n_convs long, n_children long, "
                                    "n_leaves long, saved_tokens long, ends_sha256 string, path array<binary>, sizes array<long>")


def _upper(heads: DataFrame, ended: DataFrame) -> DataFrame:
    """The nodes above all containers, from what their heads and the sequences that ended there add up to."""
    parts = heads.select("path", "sizes", (F.size("path") - 1).alias("lowest"), "conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends"))
    parts = parts.unionByName(ended.select(
        "path", "sizes", F.size("path").alias("lowest"), F.col("least").alias("conv_id"), F.col("n").alias("n_convs"),
        F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), "ends"))
    ids = F.concat(F.array(F.lit(ROOT)), F.col("path"))
    rows = parts.withColumn("ids", ids).withColumn("depth", F.explode(F.sequence(F.lit(0), "lowest")))
    nodes = rows.groupBy(F.get("ids", F.col("depth")).alias("node")).agg(
        F.first("depth").cast("long").alias("depth"), F.first(F.slice("ids", F.lit(1), F.col("depth") + 1)).alias("line"),
        F.first(F.when(F.col("depth") > 0, F.get("sizes", F.col("depth") - 1)).otherwise(0)).alias("own"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count_distinct(F.get("ids", F.col("depth") + 1)).alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"),
        F.max(F.when(F.col("depth") == F.size("path"), F.col("ends"))).alias("ends"))
    nodes = materialize(nodes, "upper-nodes")
    saved = nodes.select(F.explode("line").alias("node"), ((F.col("n_convs") - 1) * F.col("own")).alias("more")).groupBy("node").agg(F.sum("more").alias("more"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.col("depth") > 0, F.get("line", F.col("depth").cast("int") - 1))
    return nodes.join(saved, "node").withColumn("parent", parent).join(above, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("below") + F.col("more")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """The nodes of the tree of shared beginnings: one for every distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored, NULL roles and texts are
    empty, and rows without conv_id belong to no conversation.  Turns go by number, NULL first, equal
    ones by role and text.  ``conversations`` (conv_id) adds those that have no turns.

    Returns depth, conv_id (the least that begins so; with depth the key of a node), parent_conv_id (that
    of the parent, NULL for the root), n_convs, n_children, n_leaves (childless nodes from here down),
    saved_tokens (bytes of text that need not be stored or computed again from here down) and
    ends_sha256 (digest of the ids, in order, of the conversations that end here).  Without
    conversations there are no nodes.
    """
    paths = _paths(turns.where("conv_id is not null"))
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
        paths = paths.unionByName(silent.select("conv_id", F.array().cast("array<binary>").alias("path"), F.array().cast("array<long>").alias("sizes")))
    paths = materialize(paths.withColumn("end", F.when(F.size("path") > 0, F.element_at("path", -1)).otherwise(F.lit(ROOT))), "conversation-paths")
    sequences = paths.groupBy("end").agg(F.first(F.struct("path", "sizes")).alias("one")).join(_ends(paths), "end").select("one.*", "least", "n", "ends")
    placed = materialize(burst(materialize(sequences, "conversation-sequences"), container), "trie-containers")

    swept = materialize(_swept(placed.where("not ended")), "trie-nodes")
    heads = swept.where("path is not null and depth > 0")
    upper = materialize(_upper(heads, placed.where("ended")), "trie-top")
    above = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_least"))
    parent = F.when(F.size("path") > 1, F.get("path", F.size("path") - 2)).otherwise(F.lit(ROOT))
    heads = heads.withColumn("parent", parent).join(above, "parent").withColumn("parent_conv_id", F.col("parent_least"))
    inner = swept.where("path is null or depth = 0")
    return inner.select(_SWEPT).union(heads.select(_SWEPT)).union(upper.select(_SWEPT)).drop("node")
