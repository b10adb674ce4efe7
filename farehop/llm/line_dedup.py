"""Dropping lines that repeat across documents, as per-document bitmaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehop.llm.url_rules import LOWER, UPPER
from farehop.sources.storage import stage

SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z lower-cased."""
    bare = F.btrim(line, F.lit(SPACE))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _with_lines(docs: DataFrame) -> DataFrame:
    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", content.alias("content")).select("doc_id", F.xxhash64("content").alias("text_key"), F.split("content", "\n").alias("lines"))


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, hot_rows: int = 100_000) -> DataFrame:
    """``doc_id, text_key, kept_runs`` for the documents that lose lines.

    ``kept_runs`` is the document's keep bitmap, compressed to run lengths:
    the number of kept lines before each dropped one. Lines after the last
    dropped one are kept. ``text_key`` is the hash of the text, telling apart
    rows that repeat a doc_id.

    A line's key (``line_key``) of at least ``min_chars`` characters that is found in
    at least ``min_docs`` documents is kept only in the largest doc_id that
    holds it. The 128-bit hashes of the keys are range-partitioned and sorted by
    document, and one pass over each run of equal hashes keeps its
    first document. Hashes with over ``hot_rows`` lines, of which there are few
    by that very bound, would overload one task; their documents are counted
    with map-side aggregation instead, by the same rule.

    A null doc_id counts as one more document, smaller than all others.
    """
    spark = docs.sparkSession
    key = F.col("key")
    lines = stage(
        spark,
        _with_lines(docs).select("doc_id", "text_key", F.posexplode("lines").alias("position", "line"))
        .withColumn("key", line_key(F.col("line"))).filter(F.length("key") >= min_chars)
        .select(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"), "doc_id", "text_key", "position"),
        "lines",
    )
    hot = stage(spark, lines.groupBy("h1", "h2").count().filter(F.col("count") > hot_rows).select("h1", "h2"), "hot-lines")

    run = Window.partitionBy("h1", "h2")
    streamed = (
        lines.join(hot, ["h1", "h2"], "left_anti").repartitionByRange("h1", "h2")
        .withColumn("nth", F.dense_rank().over(run.orderBy(F.desc("doc_id"))))
        .withColumn("found_in", F.max("nth").over(run))
    )
    dropped = streamed.filter((F.col("found_in") >= min_docs) & (F.col("nth") > 1)).select("doc_id", "text_key", "position")

    crowded = lines.join(hot, ["h1", "h2"])
    keepers = crowded.select("h1", "h2", "doc_id").distinct().groupBy("h1", "h2").agg(F.count("*").alias("found_in"), F.max("doc_id").alias("keeper"))
    dropped = dropped.unionByName(
        crowded.join(keepers.filter(F.col("found_in") >= min_docs), ["h1", "h2"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper"))).select("doc_id", "text_key", "position")
    )
    positions = F.sort_array(F.collect_set("position"))
    return dropped.groupBy("doc_id", "text_key").agg(positions.alias("at")).select(
        "doc_id", "text_key", F.transform("at", lambda x, n: x - F.when(n == 0, 0).otherwise(F.get("at", n - 1) + 1)).alias("kept_runs")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_text`` for every row of ``docs``."""
    marks = bitmaps.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "kept_runs")
    rows = _with_lines(docs)
    rows = rows.join(marks, rows.doc_id.eqNullSafe(marks["_doc"]) & (rows.text_key == marks["_key"]), "left")
    bits = F.split(F.array_join(F.transform("kept_runs", lambda n: F.concat(F.repeat(F.lit("1"), n), F.lit("0"))), ""), "")
    kept = F.filter(F.zip_with("lines", bits, lambda line, bit: F.when(bit == "0", None).otherwise(line)), lambda line: line.isNotNull())
    return rows.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("kept_runs"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(F.when(F.col("kept_runs").isNull(), F.col("lines")).otherwise(kept), "\n").alias("kept_text"),
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, hot_rows: int = 100_000) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_text`` for every row of
    ``docs(doc_id, text)``, without the lines that ``repeated_line_bitmaps``
    marks.

    Null and empty texts are one empty line, which stays. Repeated rows lose the
    same lines. Further columns are ignored; an empty table gives no rows.
    """
    return apply_bitmaps(docs, repeated_line_bitmaps(docs, min_chars, min_docs, hot_rows))
