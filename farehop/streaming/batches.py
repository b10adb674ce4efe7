"""Exactly-once bookkeeping for ``foreachBatch`` sinks.

A micro-batch may be replayed after a restart. Each batch writes into its own
``batch=N/attempt=<id>`` folder; a batch that already has a committed attempt
is skipped, and readers use one committed attempt per batch, so a replayed
or half-written batch is never counted twice and nothing is deleted.

Per-key replacement is merge-on-read: a batch writes the complete current
rows of every key it touched plus the list of touched keys, and the current
table holds, per key, the rows of the latest batch that touched it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehop.session import checkpoint_root, run_id
from farehop.sources import storage

BATCH = "_batch"
TRIP_BUCKET = "_trip_bucket"
TRIP_BUCKETS = 256


def trip_bucket(col: str):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(TRIP_BUCKETS)).cast("int")


def stream_source_path(spark: SparkSession, path: str) -> str:
    """File streams need a folder or a glob: a single file is turned into a
    glob matching only itself."""
    fs, p = storage._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def checkpoint_location(spark: SparkSession, job: str, tag: str) -> str:
    return f"{checkpoint_root(spark)}/farehop/{job}/{tag}"


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def committed_attempt(spark: SparkSession, root: str, batch_id: int) -> str | None:
    base = _batch_dir(root, batch_id)
    for attempt in storage.child_folders(spark, base):
        path = f"{base}/{attempt}"
        if storage.is_committed(spark, path + "/done"):
            return path
    return None


def write_batch_once(spark: SparkSession, root: str, batch_id: int, parts: dict[str, DataFrame]) -> bool:
    """Writes the named parts of one micro-batch unless the batch already has
    a committed attempt. The ``done`` marker is written last and makes the
    attempt visible to readers."""
    if committed_attempt(spark, root, batch_id) is not None:
        return False
    path = f"{_batch_dir(root, batch_id)}/attempt={run_id()}"
    for name, df in parts.items():
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.parquet(f"{path}/{name}")
    spark.createDataFrame([(batch_id,)], "batch bigint").coalesce(1).write.parquet(f"{path}/done")
    return True


def committed_paths(spark: SparkSession, root: str, part: str) -> list[str]:
    """Folders of one part, one committed attempt per batch, found with a
    single glob over the commit markers instead of a listing per batch."""
    fs, pattern = storage._fs(spark, f"{root}/batch=*/attempt=*/done/{storage.COMMITTED}")
    found = fs.globStatus(pattern) or []
    first = {}
    for status in found:
        attempt = status.getPath().getParent().getParent()
        batch = attempt.getParent().getName()
        path = attempt.toString()
        if batch not in first or path < first[batch]:
            first[batch] = path
    return [f"{first[b]}/{part}" for b in sorted(first)]


def read_part(spark: SparkSession, root: str, part: str, schema=None) -> DataFrame | None:
    """All committed rows of one part over every batch, or None if none."""
    paths = committed_paths(spark, root, part)
    if not paths:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def current_rows(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    """Merge-on-read: per key, the rows of the latest batch that touched it."""
    touched = read_part(spark, root, "keys")
    rows = read_part(spark, root, "rows")
    if touched is None or rows is None:
        return None
    latest = touched.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
    return rows.join(latest, keys + [BATCH], "left_semi").drop(BATCH)
