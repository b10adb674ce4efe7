"""Connected components of a link table, by alternating star contractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.sources.storage import stage


def _large_star(links: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours to the least node around it."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("least"))
    return (
        both.join(least, "node").filter("low > node")
        .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the least of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").filter("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is
    named by its least node.

    Large-star and small-star steps alternate until the links no longer
    change. Each step takes minima with map-side aggregation and joins them
    back, so a node with very many links is never gathered in one place. Every
    state is written to the shared checkpoint folder. Links with a null end
    and links of a node to itself add nothing. An empty table gives no rows.
    """
    spark = links.sparkSession
    state = stage(spark, links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links")

    def mark(table: DataFrame):
        return table.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()

    before = mark(state)
    while before[0]:
        state = stage(spark, _small_star(_large_star(state)), "stars")
        after = mark(state)
        if after == before:
            break
        before = after
    roots = state.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return state.select("node", F.col("low").alias("component")).unionByName(roots)
