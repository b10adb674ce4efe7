"""Storing and publishing results: reports, the itinerary table,
the current-legs table and the published views."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farehop.operators.legs import LEG_IDENTITY, latest_legs
from farehop.session import run_id
from farehop.sources import storage
from farehop.sources.leg_log import split_leg_log


def write_report(df: DataFrame, path: str) -> str:
    """Writes a report as a new Parquet folder and returns it."""
    df.write.mode("errorifexists").parquet(path)
    return path


def load_log(spark: SparkSession, log: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Writes a raw leg log as a typed table, in folders by departure date and
    direction, and the rows whose times don't parse to a quarantine. Returns
    the typed rows as read back, with the log's columns.

    Each write counts the rows it reads and the rows it keeps, so that a lost
    row is noticed without another scan."""
    read, kept, set_aside = Observation("read"), Observation("kept"), Observation("set aside")
    rows = F.count(F.lit(1)).alias("rows")
    typed, _ = split_leg_log(log.observe(read, rows))
    _, quarantine = split_leg_log(log)
    # The folders' values are copies, so that the table keeps all its columns.
    folders = {"by_date": F.to_date("departureTime"), "by_direction": F.col("direction")}
    (typed.observe(kept, rows).withColumns(folders).hint("rebalance", *folders)
     .write.partitionBy(*folders).parquet(typed_path))
    write_report(quarantine.observe(set_aside, rows), quarantine_path)
    counts = [observation.get["rows"] for observation in (read, kept, set_aside)]
    if counts[0] != counts[1] + counts[2]:
        raise RuntimeError("of {} leg-log rows {} were loaded and {} set aside".format(*counts))
    return spark.read.parquet(typed_path).select(*log.columns)


def append_itineraries(spark: SparkSession, itineraries: DataFrame, table_path: str,
                       loaded_at: datetime | None = None) -> DataFrame:
    """Appends itineraries with one load stamp to the itinerary table, as a
    partition of their own, and returns the rows of this load, read from it."""
    stamp = (loaded_at or datetime.now(timezone.utc)).replace(tzinfo=timezone.utc)
    path = f"{table_path}/load={run_id()}"
    itineraries.withColumn("loaded_at", F.lit(stamp).cast("timestamp")).write.parquet(path)
    return spark.read.parquet(path)


def publish_table(spark: SparkSession, itineraries: DataFrame, name: str, root: str,
                  lifetime: timedelta = timedelta(hours=48), published_at: datetime | None = None) -> DataFrame:
    """Stores the itineraries with ``expires_at`` and points the catalog's view
    ``name`` at them, which other and, with a shared catalog, later sessions
    can read.

    Every publication is written whole before the view moves to it, so a
    reader sees the old rows or the new ones.
    """
    start = (published_at or datetime.now(timezone.utc)).replace(tzinfo=timezone.utc)
    path = storage.write_version(spark, itineraries.withColumn("expires_at", F.lit(start + lifetime).cast("timestamp")), root)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)


def publish_view(spark: SparkSession, itineraries: DataFrame, name: str,
                 lifetime: timedelta = timedelta(hours=48), published_at: datetime | None = None) -> DataFrame:
    """Creates or replaces a session view of the itineraries with
    ``expires_at``, the publication instant plus ``lifetime``, fixed at
    publication (not re-evaluated when the view is queried)."""
    start = (published_at or datetime.now(timezone.utc)).replace(tzinfo=timezone.utc)
    expires = F.lit(start + lifetime).cast("timestamp")
    itineraries.withColumn("expires_at", expires).createOrReplaceTempView(name)
    return spark.table(name)


def merge_latest(spark: SparkSession, typed: DataFrame, root: str, identity=LEG_IDENTITY, buckets: int = 64) -> DataFrame:
    """Upserts legs into the current-legs table and returns the whole table.

    Legs are kept in folders by a hash of their identity. A merge reads and
    writes only the buckets that its rows fall into, as folders of a new
    version; the others stay as they are. Merging the same rows again, or any
    split of them into batches in any order, gives the same table. A merge
    stopped midway leaves folders that no reader looks at.
    """
    root = f"{root}/buckets={buckets}"
    rows = typed.withColumn("bucket", F.pmod(F.xxhash64(*identity), F.lit(buckets)).cast("int"))
    touched = {row.bucket for row in rows.select("bucket").distinct().collect()}  # one number for each bucket
    current = storage.newest_parts(spark, root, "bucket")
    before = [path for bucket, path in current.items() if int(bucket) in touched]
    if before:
        rows = rows.unionByName(spark.read.option("basePath", root).parquet(*before).select(*rows.columns))
    merged = latest_legs(rows, [*identity, "bucket"]).repartition("bucket")
    merged.write.partitionBy("bucket").parquet(storage.next_version(spark, root))
    return current_legs(spark, root).select(*typed.columns) if current or touched else typed.filter(F.lit(False))


def current_legs(spark: SparkSession, root: str) -> DataFrame:
    """The newest folder of each bucket of a current-legs table."""
    return spark.read.option("basePath", root).parquet(*storage.newest_parts(spark, root, "bucket").values())
