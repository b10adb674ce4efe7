"""A cheap first filter for joins with a short list of keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_listed(rows: DataFrame, column: str, keys: DataFrame, bits: int = 26) -> DataFrame:
    """The rows whose ``column`` is among that of ``keys``, and a few others.

    All tasks get a bitmap of ``2^bits`` places in which each key marks one, so
    what is sent has a fixed size (8 MB) and no listed row is lost. An exact
    join has to follow; it then moves few rows. Null keys are never listed.
    """
    place = F.xxhash64(column).bitwiseAND((1 << bits) - 1)
    marked = keys.filter(F.col(column).isNotNull()).select(place.alias("_place"))
    bitmap = marked.groupBy(F.shiftright("_place", 15).alias("_block")).agg(F.expr("bitmap_construct_agg(_place & 32767)").alias("_bits"))
    found = rows.withColumn("_place", place).withColumn("_block", F.shiftright("_place", 15)).join(F.broadcast(bitmap), "_block")
    byte = F.expr("cast(conv(hex(substring(_bits, cast((_place & 32767) div 8 as int) + 1, 1)), 16, 10) as int)")
    bit = F.expr("cast(_place & 7 as int)")
    return found.filter(F.getbit(byte, bit) == 1).select(*rows.columns)
