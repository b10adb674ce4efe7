"""Reading the stored Parquet tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table of a data folder. Parquet carries its own schema, so
    nothing is inferred; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base, name))
