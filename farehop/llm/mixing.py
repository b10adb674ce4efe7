"""Drawing a training mix with given weights from a tree of sources."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehop.sources.storage import stage

log = logging.getLogger(__name__)

REST = "*"  # a child of this name takes the values that its siblings don't name


@dataclass
class Node:
    """A domain, language or source with its share among its siblings."""

    weight: float
    children: dict[str, "Node"] = field(default_factory=dict)


def _leaf(node: Node, levels: list[Column], path: str = "") -> Column:
    """Path of the leaf that a row belongs to; null where the tree has none."""
    if not node.children:
        return F.lit(path)
    named = {name: child for name, child in node.children.items() if name != REST}
    rest = node.children.get(REST)
    chosen = _leaf(rest, levels[1:], f"{path}/{REST}") if rest else F.lit(None).cast("string")
    for name, child in named.items():
        chosen = F.when(levels[0] == name, _leaf(child, levels[1:], f"{path}/{name}")).otherwise(chosen)
    return chosen


def budgets(node: Node, total: float, supply: dict[str, float], path: str = "") -> dict[str, float]:
    """Tokens that each leaf gives to a mix of ``total`` tokens.

    A node's budget is shared among its children by weight. A child that can't
    fill its share gives all it has, and its siblings take over the shortage by
    their weights. Only what all siblings together can't fill is left to the
    level above.
    """
    if not node.children:
        return {path: min(total, supply.get(path, 0))}
    room = {name: _room(child, supply, f"{path}/{name}") for name, child in node.children.items()}
    share, open_, left = dict.fromkeys(room, 0.0), {n for n, c in node.children.items() if c.weight > 0}, total
    while open_:
        weight = sum(node.children[n].weight for n in open_)
        short = {n for n in open_ if room[n] <= left * node.children[n].weight / weight}
        for name in short or open_:
            share[name] = room[name] if short else left * node.children[name].weight / weight
        left -= sum(room[n] for n in short)
        open_ = open_ - short if short else set()
    given = {}
    for name, child in node.children.items():
        given |= budgets(child, share[name], supply, f"{path}/{name}")
    return given


def _room(node: Node, supply: dict[str, float], path: str) -> float:
    if not node.children:
        return supply.get(path, 0)
    return sum(_room(child, supply, f"{path}/{name}") for name, child in node.children.items() if child.weight > 0)


def word_count(text: Column) -> Column:
    """Words of a text, the measure of tokens; 0 for null and empty texts."""
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(bare) > 0, F.size(F.split(bare, r"[ \t-\r]+"))).otherwise(0).cast("long")


def draw_mix(
    docs: DataFrame, tree: Node, levels: list[Column], share: float = 1.0, max_epochs: int = 4, seed: int = 11, bucket_bits: int = 12
) -> DataFrame:
    """``doc_id, leaf, tokens, epoch, position_key`` for every use of a
    document in the mix.

    The mix holds ``share`` times the tokens of all documents that the tree
    covers, divided by ``budgets``. A leaf may be repeated for up to
    ``max_epochs`` epochs. Each epoch has its own seeded order, by
    ``position_key``. All epochs but the last are used whole, and of the last
    one the longest prefix within the budget.

    The prefix is found from token sums of hash buckets. Documents are ordered
    one by one only in the bucket where the budget ends, so a leaf with a third
    of all rows isn't gathered in one task. What reaches the driver is one row
    per leaf of the tree.

    Null and empty texts count 0 tokens. Rows that repeat a doc_id are
    used alike. Rows outside the tree take no part. Further columns
    are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    measured = stage(
        spark, docs.select("doc_id", _leaf(tree, levels).alias("leaf"), word_count(F.col("text").cast("string")).alias("tokens")).filter("leaf is not null"), "measured"
    )
    stock = {row.leaf: row.tokens for row in measured.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).collect()}
    given = budgets(tree, share * sum(stock.values()), {leaf: n * max_epochs for leaf, n in stock.items()})
    plan = []
    for leaf, tokens in stock.items():
        whole = min(max_epochs, int((given[leaf] + 0.5) // tokens)) if tokens else int(given[leaf] >= 0)
        plan.append((leaf, whole, max(0, int(given[leaf] + 0.5) - whole * tokens)))
    plan = spark.createDataFrame(plan, "leaf string, whole int, rest long")

    order = lambda epoch: F.xxhash64("doc_id", epoch, F.lit(seed))
    rows = measured.join(plan, "leaf").withColumn("_at", order(F.col("whole"))).withColumn("_bucket", F.shiftright("_at", 64 - bucket_bits))
    sums = rows.groupBy("leaf", "rest", "_bucket").agg(F.sum("tokens").alias("n"))
    sums = sums.withColumn("before", F.sum("n").over(Window.partitionBy("leaf").orderBy("_bucket")) - F.col("n"))
    edges = sums.filter("before <= rest and before + n > rest").groupBy("leaf").agg(F.min("_bucket").alias("edge"), F.min_by("before", "_bucket").alias("before"))
    rows = rows.join(F.broadcast(edges), "leaf", "left")  # one row for each leaf of the tree
    within = rows.filter("rest > 0 and (edge is null or _bucket < edge)").select("doc_id", "leaf", "tokens", "whole", F.lit(True).alias("more"))
    last = rows.filter("rest > 0 and _bucket = edge").withColumn("upto", F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("_at", "doc_id")))
    last = last.select("doc_id", "leaf", "tokens", "whole", (F.col("upto") <= F.col("rest")).alias("more"))
    used = within.unionByName(last).filter("more").select("doc_id", "leaf", "tokens", F.col("whole").alias("epoch"))
    repeated = rows.filter("whole > 0").select("doc_id", "leaf", "tokens", F.explode(F.sequence(F.lit(0), F.col("whole") - 1)).alias("epoch"))
    return repeated.unionByName(used).withColumn("position_key", order(F.col("epoch")))


def weights_reached(tree: Node, tokens: dict[str, float]) -> dict[str, tuple[float, float]]:
    """Wanted and reached share of a mix for each child of the tree's root,
    given the tokens used of each leaf."""
    weights, total = sum(child.weight for child in tree.children.values()), sum(tokens.values())
    used = {name: sum(n for leaf, n in tokens.items() if leaf.split("/")[1] == name) for name in tree.children}
    return {name: (child.weight / weights, used[name] / total if total else 0.0) for name, child in tree.children.items()}


def keep_mix(docs: DataFrame, tree: Node, levels: list[Column], share: float, max_epochs: int = 4, seed: int = 11) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as the mix
    uses it. The shares wanted and reached are logged.

    Rows with a null doc_id are drawn like one document that repeats, as are
    rows that share a doc_id. An empty table stays empty."""
    uses = stage(docs.sparkSession, draw_mix(docs, tree, levels, share, max_epochs, seed), "mix")
    tokens = {row.leaf: row.tokens for row in uses.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).collect()}
    for name, (wanted, reached) in weights_reached(tree, tokens).items():
        log.info("mix: %s wanted %.3f, reached %.3f", name, wanted, reached)
    uses = uses.select(F.col("doc_id").alias("_used"), F.col("leaf").alias("_of"), "epoch").distinct().drop("epoch")
    rows = docs.withColumn("_leaf", _leaf(tree, levels))
    return rows.join(uses, F.col("doc_id").eqNullSafe(F.col("_used")) & (F.col("_leaf") == F.col("_of"))).drop("_leaf", "_used", "_of")
