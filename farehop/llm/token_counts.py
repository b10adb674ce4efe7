"""Token counts of documents through a cache of content digests."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.llm.tokens import encoder, text_slices
from farehop.sources.storage import exists


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of
    ``docs(doc_id, text)``; ``over_limit`` is ``n_tokens > limit``.

    ``cache`` is a folder of counts, partitioned by a digest of the tokenizer
    file. Texts are looked up by the SHA-256 digest of their content, with null
    normalised to the empty text (nothing else is normalised, as that could
    change the count). Only distinct texts without a stored count are encoded,
    and their counts are appended for later runs. A run that stops midway
    leaves valid counts behind; counts stored twice do no harm.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows stay
    repeated and a null doc_id stays null. Further columns of ``docs`` are
    ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text()
    version = hashlib.sha256(definition.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(definition)  # one tokenizer file
    folder = f"{cache.rstrip('/')}/tokenizer={version}"

    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select("doc_id", content.alias("content")).withColumn("digest", F.unhex(F.sha2("content", 256)))

    def stored() -> DataFrame:
        if not exists(spark, folder):
            return spark.createDataFrame([], "digest binary, n_tokens long")
        return spark.read.schema("digest binary, n_tokens long").parquet(folder).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def run(batches):
        count = encoder(shared.value)
        for batch in batches:
            sizes = [count.encode(part)[1] for part in text_slices(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(sizes or [np.empty(0, np.int64)]))], ["digest", "n_tokens"])

    misses = keyed.select("digest", "content").join(stored(), "digest", "left_anti").dropDuplicates(["digest"])
    misses.mapInArrow(run, "digest binary, n_tokens long").write.mode("append").parquet(folder)

    return (
        keyed.select("doc_id", "digest", F.octet_length("content").cast("long").alias("n_bytes"))
        .join(stored(), "digest", "left")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
