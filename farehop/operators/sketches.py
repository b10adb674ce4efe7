"""Approximate aggregates for dashboards over the whole leg log.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
distinct counts mergeable HyperLogLog sketches, and heavy hitters a grouped
count whose map-side partial aggregation plays the role of a frequency
sketch; every one of them combines per-partition summaries instead of
moving rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.functions import fare_number, parse_leg_time


def approx_fare_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Fare quartiles per route over priced legs; each value is one of the
    route's fares with rank error at most ``priced / accuracy``."""
    priced = log.withColumn("_fare", fare_number("minFare")).filter(F.col("_fare").isNotNull())
    return (
        priced.groupBy("departureAirportFsCode", "arrivalAirportFsCode")
        .agg(F.count(F.lit(1)).alias("priced"),
             F.percentile_approx("_fare", [0.25, 0.5, 0.75], accuracy).alias("_q"))
        .select("departureAirportFsCode", "arrivalAirportFsCode", "priced",
                F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )


def approx_destination_count(log: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct destinations per home airport and departure month.

    HLL sketches keep exact coupon lists while a group is small, so small
    counts come out exact; larger ones have a relative standard error of
    about 1.04 / sqrt(2 ** lg_config_k) (1.6 % at the default).
    """
    rows = (
        log.filter(F.col("direction") == "outbound")
        .withColumn("_dep", parse_leg_time("departureTime"))
        .filter(F.col("_dep").isNotNull())
    )
    return rows.groupBy("departureAirportFsCode", F.trunc(F.to_date("_dep"), "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("arrivalAirportFsCode", lg_config_k)).alias("destinations"),
        F.count(F.lit(1)).alias("legs"),
    )


def frequent_routes(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all logged legs.

    Route counts come from a grouped count (partially aggregated in every
    map task, so the shuffle carries one row per route and partition); the
    total is a single number read once. Counts are exact, well inside any
    error budget of a heavy-hitter sketch.
    """
    counts = log.groupBy("departureAirportFsCode", "arrivalAirportFsCode").agg(F.count(F.lit(1)).alias("est_legs"))
    total = counts.agg(F.sum("est_legs")).first()[0] or 0
    return counts.filter(F.col("est_legs") >= F.lit(share * total))
