"""The trie of conversations that begin alike, built from its leaves up.

Going from the greatest depth to the root, the conversations that end at a
depth join the nodes still alive there. The last turn of each is then cut off,
and those that have become equal are one node. So a node is found and its whole
subtree is summed up in one step.
"""

import hashlib
from collections import defaultdict
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.sources.storage import stage

_ROOT = bytes(16)
_NODES = (
    "path array<binary>, sizes array<long>, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
NO_ENDS = hashlib.sha256().hexdigest()


def gather_turns(rows: DataFrame, *keys: str) -> DataFrame:
    """``conv_id, turns`` from ``rows(conv_id, turn, role, text)``: each
    conversation's roles and texts by turn, null first. Null roles and texts
    become empty. Turns of one number are ordered by role and text, and
    repeated rows are repeated turns. ``keys`` are kept beside conv_id."""
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = F.sort_array(F.collect_list(F.struct("turn", filled("role"), filled("text"))))
    return rows.groupBy(*keys, "conv_id").agg(F.transform(turns, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """Digests of all beginnings of each conversation, from the empty one on,
    and the code points of each turn's text."""

    def run(batches):
        for batch in batches:
            paths, sizes = [], []
            for turns in batch.column(1).to_pylist():
                path = [_ROOT]
                for turn in turns or []:
                    role, text = (turn["role"] or "").encode(), (turn["text"] or "").encode()
                    path.append(hashlib.blake2b(b"%s%d:%s%s" % (path[-1], len(role), role, text), digest_size=16).digest())
                paths.append(path)
                sizes.append([0, *(len(turn["text"] or "") for turn in turns or [])])
            yield pa.record_batch([batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))], ["conv_id", "path", "sizes"])

    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turns").mapInArrow(run, "conv_id long, path array<binary>, sizes array<long>")


def _digest_ends(ends: DataFrame, block: int = 4096) -> DataFrame:
    """``end, ends_sha256``: the digest of each group's ascending ids, joined
    by commas. Ids are joined in blocks first, so that a very large group
    reaches its last task as few rows, which are digested one by one."""
    blocks = ends.groupBy("end", F.expr(f"conv_id div {block}").alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches):
        end, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == end:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((end, digest.hexdigest()))
                end, digest = key, hashlib.sha256(ids.encode())
            yield pa.record_batch([pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.binary(), pa.string()))], ["end", "ends_sha256"])
        if digest:
            yield pa.record_batch([pa.array([end], pa.binary()), pa.array([digest.hexdigest()])], ["end", "ends_sha256"])

    return blocks.repartition("end").sortWithinPartitions("end", "block").select("end", "ids").mapInArrow(run, "end binary, ends_sha256 string")


def _peel(rows: list[dict], top: int):
    """All nodes at depth ``top`` or deeper of some distinct conversations,
    whole subtrees at a time."""
    ending = defaultdict(list)
    for row in rows:
        ending[len(row["path"]) - 1].append(row)
    alive = {}
    for depth in range(max(ending, default=-1), top - 1, -1):
        nodes = {}
        for part in chain(alive.values(), ending[depth]):
            key = part["path"][depth]
            node = nodes.get(key)
            if node is None:
                node = nodes[key] = {
                    "path": part["path"], "sizes": part["sizes"], "conv_id": part["conv_id"], "n_convs": 0, "n_children": 0,
                    "n_leaves": 0, "saved_tokens": 0, "ends_sha256": NO_ENDS,
                }
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            node["n_convs"] += part["n_convs"]
            if "n_children" in part:
                node["n_children"] += 1
                node["n_leaves"] += part["n_leaves"]
                node["saved_tokens"] += part["saved_tokens"]
            else:
                node["ends_sha256"] = part["ends_sha256"]
        for node in nodes.values():
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["sizes"][depth]
            yield depth, node
        alive = nodes


def _peel_apart(classes: DataFrame, top: int, rows_at_once: int = 5000) -> DataFrame:
    """The nodes at depth ``top`` or deeper. Conversations that share their
    first ``top`` turns meet in one task; there are at most as many as the
    caller has made sure of."""

    def run(batches):
        def flush(rows):
            found = [
                (depth, node["path"][max(depth - 1, 0) : depth + 1] if depth > top else node["path"][: depth + 1], node["sizes"][: depth + 1][-1 if depth > top else 0 :], *list(node.values())[2:])
                for depth, node in _peel(rows, top)
            ]
            for start in range(0, len(found), 10_000):
                part = zip(*found[start : start + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(part, schema.types)], schema=schema)

        held, last = [], None
        for batch in batches:
            for row in batch.to_pylist():
                key = row["path"][top]
                if key != last and len(held) >= rows_at_once:
                    yield from flush(held)
                    held = []
                held.append(row)
                last = key
        yield from flush(held)

    schema = pa.schema([
        ("depth", pa.int64()), ("path", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())), ("conv_id", pa.int64()), ("n_convs", pa.int64()),
        ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ])
    longer = classes.filter(F.size("path") > top).withColumn("_top", F.col("path")[top])
    rows = longer.repartition("_top").sortWithinPartitions("_top").select("path", "sizes", "conv_id", "n_convs", "ends_sha256")
    return rows.mapInArrow(run, "depth long, " + _NODES)


def _peel_level(alive: DataFrame, classes: DataFrame, depth: int) -> DataFrame:
    """The nodes of one depth, from those below it and the conversations that
    end there. A node with very many of either is summed up in every task."""
    below = alive.select(
        F.slice("path", 1, depth + 1).alias("path"), F.slice("sizes", 1, depth + 1).alias("sizes"), "conv_id", "n_convs",
        F.lit(1).alias("child"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256"),
    )
    ended = classes.filter(F.size("path") == depth + 1).select(
        "path", "sizes", "conv_id", "n_convs", F.lit(0).alias("child"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), "ends_sha256"
    )
    nodes = below.unionByName(ended).groupBy("path", "sizes").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("below"), F.max("ends_sha256").alias("ends_sha256"),
    )
    saved = F.col("below") + (F.col("n_convs") - 1) * F.col("sizes")[depth]
    return nodes.select(
        F.lit(depth).cast("long").alias("depth"), "path", "sizes", "conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def prefix_trie(conversations: DataFrame, together: int = 1000) -> DataFrame:
    """One row for each distinct beginning of ``conversations(conv_id,
    turns)``, where ``turns`` is an array of ``role, text``.

    - ``conv_id``: the least conversation that begins so; ``depth``: its turns.
    - ``parent_conv_id``: that of the node one turn shorter; null for the root.
    - ``n_convs``, ``n_children``: conversations and nodes that go on from it.
    - ``n_leaves``: nodes without children in its subtree, itself included.
    - ``saved_tokens``: code points that its subtree stores once instead of
      once for each conversation.
    - ``ends_sha256``: digest of the ascending ids that end there.

    Equal conversations are merged first. Where at most ``together`` distinct
    ones share their first turns, their subtree is peeled within a task, however
    deep it is. Only the depths above that, which many share, are peeled one
    after the other across all tasks.

    Null turns mean none, null roles and texts are empty, and further columns
    are ignored. Every row is a conversation, so a repeated conv_id counts
    repeatedly; rows with a null conv_id take no part. An empty table gives no
    rows.
    """
    spark = conversations.sparkSession
    paths = stage(spark, _paths(conversations.filter("conv_id is not null")).withColumn("end", F.element_at("path", -1)), "paths")
    copies = paths.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    firsts = paths.join(copies, ["end", "conv_id"]).dropDuplicates(["end"])
    classes = stage(spark, firsts.join(_digest_ends(paths.select("end", "conv_id")), "end").drop("end"), "distinct")

    beginnings = classes.select(F.posexplode("path").alias("depth", "key")).groupBy("depth", "key").count()
    shared = beginnings.filter(F.col("count") > together).agg(F.max("depth")).first()[0]
    top = 0 if shared is None else shared + 1
    nodes = [stage(spark, _peel_apart(classes, top), "nodes")]
    alive = nodes[0].filter(F.col("depth") == top)
    for depth in range(top - 1, -1, -1):
        nodes.append(stage(spark, _peel_level(alive, classes, depth), "nodes"))
        alive = nodes[-1]
    found = nodes[0]
    for level in nodes[1:]:
        found = found.unionByName(level)

    found = found.withColumns({"key": F.element_at("path", -1), "above": F.when(F.size("path") > 1, F.element_at("path", -2))})
    parents = found.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return found.join(parents, "above", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
