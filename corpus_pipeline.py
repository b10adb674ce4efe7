"""From raw documents to sharded training data, stage by stage.

Each stage reads what the one before it kept and returns the columns of
documents; the last adds each document's shard.
"""

from pyspark.sql import DataFrame, SparkSession

from farehop.llm import decontaminate, hash_tree, mixing, near_dups, quality, queries
from farehop.sources.storage import stage
from farehop.sources.tables import read_table

# Size of the training mix, as a part of the tokens left after cleaning.
MIX_SHARE = 0.8


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules together find bad."""
    return quality.drop_bad(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dups.keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixing_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes of each source what the mix calls for; scarce ones are repeated."""
    return mixing.keep_mix(docs, queries.mix_tree(), queries.mix_levels(), share=MIX_SHARE)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the shard of each document."""
    return hash_tree.place(docs, hash_tree.even_tree())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing to weights", mixing_to_weights),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over a folder's documents; each result is written to the
    shared checkpoint folder and read back for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(spark, function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
