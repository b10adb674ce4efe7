"""The subpackage's jobs over the stored tables of a data folder."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehop.llm import (
    collocations, decontaminate, hash_tree, language_model, line_dedup, mixing, near_dups, packed_ids, piece_merges, quality, token_counts, url_rules,
)
from farehop.session import checkpoint_root, run_id
from farehop.sources.storage import output_path
from farehop.sources.tables import read_table

# Host, path and verdict of the rules for page URLs.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Shares of the training mix: two domains of known sources and the rest.
LANGUAGES = {"en": 6.0, "de": 1.5, "fr": 1.5, "es": 1.0}
DOMAINS = {
    "reference": (3.0, ["src1", "src2", "src3", "src4", "src5"]),
    "news": (3.0, ["src6", "src7", "src8", "src9", "src10"]),
    mixing.REST: (4.0, ["src0", mixing.REST]),
}


def mix_tree() -> mixing.Node:
    """Domains, their languages, and the sources within each."""
    tree = mixing.Node(1.0)
    for domain, (weight, sources) in DOMAINS.items():
        leaves = lambda: {source: mixing.Node(1.0) for source in dict.fromkeys([*sources, mixing.REST])}
        languages = {language: mixing.Node(share, leaves()) for language, share in LANGUAGES.items()}
        tree.children[domain] = mixing.Node(weight, languages | {mixing.REST: mixing.Node(0.5, leaves())})
    return tree


def mix_levels() -> list:
    """Domain, language and source of a document."""
    domain = F.lit(mixing.REST)
    for name, (_, sources) in DOMAINS.items():
        if name != mixing.REST:
            domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    return [domain, F.col("lang"), F.col("source")]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary, counted once
    per distinct text; counts are kept for later runs over the same folder."""
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), output_path(spark, "token_counts", data_dir)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether it is good enough to keep."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; one in ten ids is held out of
    the model's training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.score_documents(read_table(spark, data_dir, "documents").withColumn("held_out", held_out), _tokenizer("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards, and its shard if there were 17."""
    return hash_tree.shard_documents(read_table(spark, data_dir, "documents"), hash_tree.even_tree())


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document's token ids to packed binary blocks and reports
    each document's place, length and checksum as read back from them."""
    path = f"{checkpoint_root(spark)}/farehop/token-ids/{run_id()}"
    packed_ids.write_ids(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), path, end_id=1)
    return packed_ids.read_ids(spark.read.parquet(path))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every use of a document in a training mix with the given shares."""
    return mixing.draw_mix(read_table(spark, data_dir, "documents"), mix_tree(), mix_levels())


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one kept of each."""
    return near_dups.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines, those dropped as repeats, and a digest of what
    is left of the text."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or reworded."""
    return decontaminate.find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's subword ids and of the text decoded from
    them."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = piece_merges.encode_documents(read_table(spark, data_dir, "documents"), model)
    return piece_merges.decode_documents(encoded, model).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words occur together most exclusively."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
