"""Session settings the jobs rely on, and where they keep their outputs."""

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # Adaptive execution: runtime join strategy from real sizes, coalescing
    # of small shuffle partitions and splitting of skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target shuffle partition size after coalescing; Parquet input splits
    # of the same order keep tasks within executor memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Leg times are wall-clock texts; keep any zoned conversion neutral.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "farehop", **settings) -> SparkSession:
    """A session with the settings above, plus any given as keyword
    arguments (dots written as underscores are not translated)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **settings}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    When the session has none (a local session), a folder under the
    warehouse directory is registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = conf or (spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Folder of the tables the jobs write: ``spark.farehop.store`` when set,
    else the session's warehouse directory.

    On a cluster with neither set, the warehouse is a folder of the working
    directory, where each machine could keep its own part of a table, or which
    executors may not write to. The tables then go to ``farehop/store`` in the
    folder that the cluster names in ``spark.checkpoint.dir``, which all
    executors share and later sessions find again. This includes
    ``local-cluster`` sessions, whose executors are processes of their own."""
    root = (spark.conf.get("spark.farehop.store", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    master = spark.sparkContext.master
    if root != f"file:{os.getcwd()}/spark-warehouse" or master == "local" or master.startswith("local["):
        return root
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/") + "/farehop/store"
    if master.startswith("local-cluster"):  # all on this machine
        return root
    raise ValueError("set spark.farehop.store, spark.sql.warehouse.dir or spark.checkpoint.dir to a folder that all executors share")


def run_id() -> str:
    """A new, sortable id for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
