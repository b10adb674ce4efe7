"""Placing rows on shards by weighted hash draws down a tree."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehop.sources.storage import stage

# region -> rack -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(regions: int = 2, racks: int = 2, shards: int = 4) -> Tree:
    """A tree of equal weights; shards are numbered from 0."""
    return {
        f"region{r}": {f"rack{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)}
        for r in range(regions)
    }


def grow(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own. No existing
    weight changes, so rows move only into the new shard."""
    number = 1 + max(shard for racks in tree.values() for shards in racks.values() for shard in shards)
    return tree | {f"region-of-{number}": {"rack0": {number: weight}}}


def _draw(key: Column, children: dict[str, float]) -> Column:
    """The child that wins: each draws an exponential time with its weight as
    rate, from the hash of the key and its own name, and the least time wins.
    Children of weight 0 never do."""
    scale = float(2**52)
    times = []
    for name, weight in children.items():
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 12) + F.lit(0.5)) / scale
            times.append(F.struct((-F.log(uniform) / weight).alias("time"), F.lit(name).alias("name")))
    return F.array_min(F.array(*times))["name"] if times else F.lit(None).cast("string")


def _choose(parent: Column, options: dict[str, Column]) -> Column:
    chosen = F.lit(None).cast("string")
    for name, option in options.items():
        chosen = F.when(parent == name, option).otherwise(chosen)
    return chosen


def place(rows: DataFrame, tree: Tree, key: str = "doc_id", column: str = "shard") -> DataFrame:
    """``rows`` with the number of each row's shard in ``column``.

    The key descends from region to rack to shard. At each level the children
    draw with the sums of their shards' weights. A change of weights moves rows
    only into or out of the subtrees whose weights change; between all others
    every row stays. Only the key and the tree decide, so rows with equal keys
    share a shard, as do all rows with a null key. A column of the same name is
    replaced.
    """
    total = lambda node: sum(map(total, node.values())) if isinstance(node, dict) else node
    region, rack = f"_{column}_region", f"_{column}_rack"
    k = F.col(key)
    shards = {f"{r}/{c}": {f"{r}/{c}/{s}": w for s, w in leaf.items()} for r, racks in tree.items() for c, leaf in racks.items()}
    return (
        rows.withColumn(region, _draw(k, {r: total(racks) for r, racks in tree.items()}))
        .withColumn(rack, _choose(F.col(region), {r: _draw(k, {f"{r}/{c}": total(leaf) for c, leaf in racks.items()}) for r, racks in tree.items()}))
        .withColumn(column, F.substring_index(_choose(F.col(rack), {c: _draw(k, leaf) for c, leaf in shards.items()}), "/", -1).cast("int"))
        .drop(region, rack)
    )


def number_slots(rows: DataFrame, order: list[str], bucket_rows: int = 50_000) -> DataFrame:
    """``rows`` with a gapless ``slot`` from 0 within each ``shard``.

    A shard's rows are dealt into hash buckets of about ``bucket_rows`` rows by
    the first column of ``order`` and numbered bucket by bucket, in that order.
    Equal rows may swap numbers.
    """
    shards = max(1, rows.agg(F.count_distinct("shard")).first()[0])
    buckets = max(1, rows.count() // (shards * bucket_rows))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(order[0], F.lit("slot")), F.lit(buckets)))
    counts = dealt.groupBy("shard", "_bucket").agg(F.count("*").alias("_n"))
    before = counts.select("shard", "_bucket", (F.sum("_n").over(Window.partitionBy("shard").orderBy("_bucket")) - F.col("_n")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy(*order))
    return dealt.withColumn("_nth", inside).join(before, ["shard", "_bucket"]).withColumn("slot", F.col("_before") + F.col("_nth") - 1).drop("_bucket", "_nth", "_before")


def shard_documents(docs: DataFrame, tree: Tree) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every
    row of ``docs(doc_id, text)``.

    ``size`` is the text's UTF-8 length plus 1, ``slot`` the row's place in its
    shard, and ``grown_shard`` its shard once the tree has one more. A null
    text counts as empty. Rows with equal ids, or with none, share a shard.
    Further columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = stage(docs.sparkSession, place(place(sized, tree), grow(tree), column="grown_shard"), "shards")
    return number_slots(placed, ["doc_id", "text_crc32", "size"]).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
