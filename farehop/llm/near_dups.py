"""Near-duplicate documents by MinHash banding and exact confirmation."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.llm.components import connected_components
from farehop.llm.listed import keep_listed
from farehop.llm.words import SHINGLE_WORDS, MinHasher, band_buckets, jaccard_at_least, shingle_set
from farehop.sources.storage import stage

BAND_ROWS = 4


def _sketch(docs: DataFrame, size: int, hashes: int) -> DataFrame:
    """Set size, digest of the shingle set, band buckets and the low byte of
    each MinHash minimum per row."""

    def run(batches):
        hasher = MinHasher(hashes)
        for batch in batches:
            counts, keys, buckets, lows = [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, size)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles) if len(shingles) else None)
                minima = hasher.signature(shingles) if len(shingles) else None
                buckets.append(None if minima is None else band_buckets(minima, BAND_ROWS))
                lows.append(None if minima is None else minima.astype(np.uint8).tobytes())
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(buckets, pa.list_(pa.int64())), pa.array(lows, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "buckets", "lows"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, buckets array<long>, lows binary")


def _shingles(docs: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            sets = [shingle_set(text, size).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], ["doc", "shingles"])

    return docs.mapInArrow(run, "doc long, shingles binary")


def _stars(classes: DataFrame) -> DataFrame:
    """``hub, doc``: every document of a shared band bucket beside the
    bucket's least document. Two documents of one bucket share a hub."""
    bands = classes.select("doc", F.explode("buckets").alias("bucket"))
    hubs = bands.groupBy("bucket").agg(F.min("doc").alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n")
    hubs = stage(classes.sparkSession, hubs, "hubs")
    return keep_listed(bands, "bucket", hubs).join(hubs, "bucket").filter("doc <> hub").select("hub", "doc").distinct()


def _compare(pairs: DataFrame, table: DataFrame, column: str, accept) -> DataFrame:
    """The ``hub, doc`` pairs whose two values of ``column`` are accepted."""
    sided = (
        pairs.join(table.select("doc", F.col(column).alias("left")), "doc")
        .join(table.select(F.col("doc").alias("hub"), F.col(column).alias("right")), "hub")
        .select("hub", "doc", "left", "right")
    )

    def run(batches):
        for batch in batches:
            keep = [accept(a, b) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select(["hub", "doc"]).filter(pa.array(keep, pa.bool_()))

    return sided.mapInArrow(run, "hub long, doc long")


def _search_blocks(groups: DataFrame, sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Links between members of one hub's group that lie in different
    components.

    The members outside the group's largest component are searched against
    all its members, in blocks of about ``block`` documents a side, so memory
    is bounded and only confirmed links leave a task (one for each two
    components in a block).
    """
    parts = groups.groupBy("hub", "component").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("hub").agg(
        F.sum("n").alias("members"), F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("parts")
    ).filter("parts > 1 and members > 2")
    members = groups.join(sizes, "hub").withColumn("query", F.col("component") != F.col("largest.component"))
    member_blocks = F.ceil(F.col("members") / block).cast("int")
    query_blocks = F.ceil((F.col("members") - F.col("largest.n")) / block).cast("int")
    spread = lambda n: F.pmod(F.xxhash64("doc"), n).cast("int")
    every = lambda n: F.sequence(F.lit(0), n - 1)
    as_member = members.select("hub", "doc", "component", F.lit(False).alias("query"), spread(member_blocks).alias("m"), F.explode(every(query_blocks)).alias("q"))
    as_query = members.filter("query").select("hub", "doc", "component", "query", spread(query_blocks).alias("q"), F.explode(every(member_blocks)).alias("m"))
    rows = as_member.unionByName(as_query).join(sets, "doc")

    def search(table: pa.Table) -> pa.Table:
        docs, component = table["doc"].to_numpy(), table["component"].to_numpy()
        query = table["query"].to_numpy()
        shingles = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        at = np.flatnonzero(~query)
        lengths = np.array([len(shingles[i]) for i in at])
        values, owner = np.concatenate([shingles[i] for i in at] or [np.empty(0, np.uint64)]), np.repeat(np.arange(len(at)), lengths)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        found = {}
        for i in np.flatnonzero(query):
            low, high = np.searchsorted(values, shingles[i], "left"), np.searchsorted(values, shingles[i], "right")
            runs = high - low
            hits = np.repeat(low - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
            common = np.bincount(owner[hits], minlength=len(at))
            linked = (100 * common >= percent * (lengths + len(shingles[i]) - common)) & (component[at] != component[i])
            for j in at[linked]:
                found.setdefault((component[i], component[j]), (docs[i], docs[j]))
        pairs = list(found.values())
        return pa.table({"hub": pa.array([a for a, _ in pairs], pa.int64()), "doc": pa.array([b for _, b in pairs], pa.int64())})

    return rows.groupBy("hub", "m", "q").applyInArrow(search, "hub long, doc long")


def near_duplicates(
    docs: DataFrame, percent: int = 75, size: int = SHINGLE_WORDS, hashes: int = 128, block: int = 512
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of
    ``docs(doc_id, text)``.

    Two documents are linked when ``100 * intersection >= percent * union``
    holds for their sets of ``size``-word shingles. A component is named by
    its least doc_id, and that document is kept.

    1. Documents with equal sets form a class, represented by its least id.
    2. Bands of four universal-hash minima deal representatives into buckets.
       Each is compared with its bucket's least member: first one byte of each
       minimum, with room for five standard errors, then the full sets.
    3. Where a hub's group still lies in several components, the rest is
       searched exhaustively in blocks, so no link within a bucket is lost.
    4. Links become components by large-star and small-star steps.

    With 32 bands, two documents at a similarity of 0.75 miss every common
    bucket with a probability of about 5 in a million.

    Null and empty texts, and texts of white space only, have no shingles and
    are linked with nothing. A row with a null doc_id is not linked either;
    its component is null and it is kept. Repeated rows share a component; if
    a doc_id repeats with other texts, each row is judged by its own text.
    Further columns of ``docs`` are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stage(spark, _sketch(texts, size, hashes), "sketches")
    classes = stage(
        spark,
        sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc"), F.first("buckets").alias("buckets"), F.first("lows").alias("lows")),
        "classes",
    )
    stars = stage(spark, _stars(classes), "stars")

    share = percent / 100
    enough = int(hashes * share - 5 * (hashes * share * (1 - share)) ** 0.5)
    alike = lambda a, b: np.count_nonzero(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)) >= enough
    named = stars.select(F.explode(F.array("hub", "doc")).alias("doc"))
    plausible = stage(spark, _compare(stars, keep_listed(classes.select("doc", "lows"), "doc", named), "lows", alike), "plausible")

    crowded = stars.groupBy("hub").count().filter("count > 1").select("hub")
    groups = stars.join(crowded, "hub", "left_semi")
    groups = groups.unionByName(crowded.select("hub", F.col("hub").alias("doc")))
    wanted = plausible.select("doc").union(plausible.select("hub")).union(groups.select("doc")).distinct()
    wanted = stage(spark, wanted, "wanted")
    listed = keep_listed(texts.withColumnRenamed("doc_id", "doc"), "doc", wanted)
    sets = stage(spark, _shingles(listed.join(wanted, "doc", "left_semi"), size), "sets")

    linked = lambda a, b: jaccard_at_least(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent)
    links = stage(spark, _compare(plausible, sets, "shingles", linked).toDF("a", "b"), "confirmed")
    components = connected_components(links)

    placed = groups.join(components, groups.doc == components.node, "left").select("hub", "doc", F.coalesce("component", "doc").alias("component"))
    more = stage(spark, _search_blocks(placed, sets, percent, block).toDF("a", "b"), "searched")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    named = classes.join(components, classes.doc == components.node, "left").select("set_key", F.coalesce("component", "doc").alias("component"))
    return (
        sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_one_per_group(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` whose document is its group's kept one.

    Rows with a null doc_id stay, and repeated rows stay or go together; where
    a doc_id repeats with other texts, its rows go if one of them is a near
    duplicate. An empty table stays empty."""
    dropped = near_duplicates(docs, **settings).filter(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped"), "left_anti")
