"""Allow and block rules for page URLs, looked up by short hash prefixes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8  # hexadecimal digits of the digest that are joined on: 32 bits


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or
    ``#``; empty for null and for a URL without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty where the host is unknown."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _expressions(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """Every host suffix of up to ``labels`` labels, joined with every path
    prefix of one of the given lengths."""
    parts = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    paths = F.filter(
        F.transform(F.array(*map(F.lit, lengths)), lambda n: F.when(F.length(path) >= n, F.substring(path, F.lit(1), n))), lambda p: p.isNotNull()
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of
    ``pages(page_id, url)`` under ``rules(host, path, verdict)``.

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's. The longest fitting rule wins; among equally long ones that
    with the longer host, and ``block`` before ``allow``. Without a fitting rule
    the verdict is ``default`` and the rule null.

    Each distinct URL is expanded into host suffixes and path prefixes, as many
    as the rules can match. These are joined to the rules on the first 32 bits
    of their SHA-256 digests and confirmed on the whole digest. A URL that many
    pages share is judged once.

    Null URLs and those without ``://`` have an empty host and path and fit no
    rule. Rules with a null host or path are ignored. Repeated pages stay
    repeated; further columns are ignored. Without pages there are no rows.
    """
    known = (
        rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
        .filter("rule_host is not null and rule_path is not null")
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .withColumn("rule_digest", F.sha2("rule", 256))
        .withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    )
    # Two figures about the rules: the most labels, and the distinct path
    # lengths, of which there are no more than the longest path has characters.
    labels, lengths = known.agg(F.max(F.size(F.split("rule_host", r"\."))), F.collect_set(F.length("rule_path"))).first()
    urls = pages.select("url").filter("url is not null").distinct()
    parts = urls.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    expanded = (
        parts.select("url", F.explode(_expressions(F.col("host"), F.col("path"), labels or 1, sorted(lengths) or [0])).alias("expression"))
        .select("url", F.sha2("expression", 256).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    rank = F.struct(F.length("rule"), F.length("rule_host"), F.col("rule_verdict") == "block")
    judged = (
        expanded.join(known, "prefix").filter("digest = rule_digest")
        .groupBy("url").agg(F.max_by(F.struct("rule", "rule_verdict"), rank).alias("best"))
    )
    return pages.select("page_id", "url").join(judged, "url", "left").select(
        "page_id", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )
