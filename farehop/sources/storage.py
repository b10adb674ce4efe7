"""Folders of the tables the jobs write, through Hadoop's FileSystem API so
the same code works on HDFS, object stores and local disks.

Nothing here deletes: appends add files, merges write a new version folder
and readers pick the newest committed one.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from farehop.session import checkpoint_root, run_id, store_root

COMMITTED = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a folder holds the commit marker of a finished write."""
    return exists(spark, path.rstrip("/") + "/" + COMMITTED)


def matching(spark: SparkSession, pattern: str, levels_up: int = 0) -> list[str]:
    """Paths that match a glob pattern, or their folders so many levels up."""
    fs, p = _fs(spark, pattern)
    found = []
    for status in fs.globStatus(p) or []:
        path = status.getPath()
        for _ in range(levels_up):
            path = path.getParent()
        found.append(path.toString())
    return sorted(found)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def dataset_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs
    never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def output_path(spark: SparkSession, table: str, data_dir: str) -> str:
    """Folder of a job's output table for one input folder."""
    return f"{store_root(spark)}/{table}/{dataset_tag(data_dir)}"


def newest_parts(spark: SparkSession, root: str, column: str) -> dict[str, str]:
    """For each value of a versioned table's partition column, its folder in
    the newest committed version that has one."""
    committed = {path.rsplit("/", 1)[1] for path in matching(spark, f"{root}/v=*/{COMMITTED}", levels_up=1)}
    found = {}
    for path in matching(spark, f"{root}/v=*/{column}=*"):  # sorted, so that newer versions come later
        version, part = path.rsplit("/", 2)[1:]
        if version in committed:
            found[part.split("=", 1)[1]] = path
    return found


def next_version(spark: SparkSession, root: str) -> str:
    versions = [int(v[2:]) for v in child_folders(spark, root) if v.startswith("v=") and v[2:].isdigit()]
    return f"{root}/v={max(versions, default=0) + 1:08d}"


def write_version(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Writes ``df`` as the next version of a versioned table and returns
    its folder. A write stopped midway leaves an uncommitted folder that
    readers skip and the next write numbers past."""
    path = next_version(spark, root)
    df.write.mode("errorifexists").parquet(path)
    return path


def stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as a Parquet table in the shared checkpoint folder and
    returns it read back: later steps read the committed files instead of
    recomputing the plan, and a lost executor costs no recomputation."""
    path = f"{checkpoint_root(spark)}/farehop/staged/{run_id()}-{label}"
    df.write.parquet(path)
    return spark.read.parquet(path)
