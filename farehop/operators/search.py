"""Trips and the request grids derived from them.

A trip asks for an outbound and a return date. Its outbound grid holds one
schedule request per home airport and hour; its return grid one request per
reached destination and home. Grids are built with ``posexplode`` and
``sequence`` on each trip row, so no cross join is involved and a grid grows
linearly with the trips.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.config import FARE_MARKET, HOME_AIRPORTS, OUTBOUND_REQUEST_HOURS
from farehop.functions import fare_path, inbound_path, outbound_path, parse_trip_date


def validate_trips(trips: DataFrame, homes: Sequence[str] = HOME_AIRPORTS) -> DataFrame:
    """One row per trip: typed dates when both texts are valid, the homes
    (the default list when NULL), ``valid`` and a ``reason`` for invalid ones
    ('bad_outbound' first, then 'bad_inbound'). A return date before the
    outbound date stays valid."""
    out_day = parse_trip_date("outbound_date")
    in_day = parse_trip_date("inbound_date")
    default_homes = F.array(*[F.lit(h) for h in homes])
    return (
        trips.select(
            "trip_id",
            out_day.alias("_out"),
            in_day.alias("_in"),
            F.coalesce(F.col("homes"), default_homes).alias("homes"),
        )
        .withColumn("valid", F.col("_out").isNotNull() & F.col("_in").isNotNull())
        .select(
            "trip_id",
            F.when(F.col("valid"), F.col("_out")).alias("outbound_day"),
            F.when(F.col("valid"), F.col("_in")).alias("inbound_day"),
            "homes",
            "valid",
            F.when(F.col("_out").isNull(), F.lit("bad_outbound"))
            .when(F.col("_in").isNull(), F.lit("bad_inbound")).alias("reason"),
        )
    )


def valid_trips(trips: DataFrame, homes: Sequence[str] = HOME_AIRPORTS) -> DataFrame:
    return validate_trips(trips, homes).filter("valid")


def outbound_requests(valid: DataFrame, hours: Sequence[int] = OUTBOUND_REQUEST_HOURS) -> DataFrame:
    """Outbound schedule grid: trip x home x hour, with the request path."""
    hour_list = F.array(*[F.lit(int(h)) for h in hours])
    return (
        valid.select("trip_id", "outbound_day", F.posexplode("homes").alias("home_position", "home"))
        .withColumn("hour", F.explode(hour_list))
        .select(
            "trip_id", "home", F.col("home_position").cast("int"), F.col("hour").cast("int"),
            outbound_path("home", "outbound_day", "hour").alias("request_path"),
        )
    )


def destinations(outbound_legs: DataFrame) -> DataFrame:
    """Distinct destinations reached by each trip's outbound legs, compared
    exactly, with the number of legs reaching each. Homes reached from
    another home stay in the set."""
    return outbound_legs.groupBy("trip_id", F.col("arrivalAirportFsCode").alias("destination")).agg(
        F.count(F.lit(1)).alias("leg_count"))


def inbound_requests(dests: DataFrame, valid: DataFrame) -> DataFrame:
    """Return schedule grid: each destination of a trip to each of its homes
    on the return date. A destination that is itself a home is asked for
    every home, itself included."""
    return (
        dests.select("trip_id", "destination")
        .join(valid.select("trip_id", "inbound_day", "homes"), "trip_id")
        .select("trip_id", "destination", "inbound_day",
                F.posexplode("homes").alias("home_position", "home"))
        .select(
            "trip_id", "destination", "home", F.col("home_position").cast("int"),
            inbound_path("destination", "home", "inbound_day").alias("request_path"),
        )
    )


def fare_requests(legs: DataFrame, market: Sequence[str] = FARE_MARKET) -> DataFrame:
    """Distinct fare request keys, one per trip, route and departure date of
    the scanned legs; carrier and flight do not matter."""
    keys = legs.select(
        "trip_id",
        F.col("departureAirportFsCode").alias("from_code"),
        F.col("arrivalAirportFsCode").alias("to_code"),
        F.to_date("departureTime").alias("departure_date"),
    ).distinct()
    return keys.withColumn(
        "request_path",
        F.when(F.col("departure_date").isNotNull() & F.col("from_code").isNotNull() & F.col("to_code").isNotNull(),
               fare_path("from_code", "to_code", "departure_date", tuple(market))),
    )
