"""Pricing fare requests from landed fare responses.

A leg's fare is the first one-way quote of its route and date, not the
lowest; it ignores carrier and flight. One landed snapshot answers each
request key, so a fare is fetched and decoded once per key, not per leg.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.sources.responses import decode_fare

FARE_KEYS = ["trip_id", "from_code", "to_code", "departure_date"]


def price_requests(fare_requests: DataFrame, landed_fares: DataFrame) -> DataFrame:
    """Each fare request with its landed response decoded: ``min_fare`` (the
    first quote's MinPrice) and ``outcome`` ('priced', 'no_quotes',
    'no_min_price', 'failed', or 'missing' without a landed response)."""
    picked = landed_fares.select("trip_id", "request_path", "response_id", "body", "fetch_count")
    joined = decode_fare(fare_requests.join(picked, ["trip_id", "request_path"], "left"))
    return joined.withColumn(
        "outcome", F.when(F.col("response_id").isNull(), F.lit("missing")).otherwise(F.col("outcome"))
    ).withColumn("min_fare", F.when(F.col("outcome") == "priced", F.col("first_price")))


def first_quote(fare_requests: DataFrame, landed_fares: DataFrame) -> DataFrame:
    return price_requests(fare_requests, landed_fares).select(*FARE_KEYS, "min_fare", "outcome")


def quote_order_gap(fare_requests: DataFrame, landed_fares: DataFrame) -> DataFrame:
    """For each priced request: number of quotes, the first price, the lowest
    price among quotes having one, and their gap."""
    priced = price_requests(fare_requests, landed_fares).filter(F.col("outcome") == "priced")
    lowest = F.array_min(F.transform("quotes", lambda q: q["MinPrice"]))
    return priced.select(
        *FARE_KEYS,
        F.size("quotes").cast("bigint").alias("quotes"),
        F.col("min_fare").alias("first"),
        lowest.alias("lowest"),
    ).withColumn("gap", F.col("first") - F.col("lowest"))
