"""Decoding landed schedule responses into one row per scheduled leg."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.functions import parse_leg_time
from farehop.schemas import LEG
from farehop.sources.responses import decode_schedule

LEG_FIELDS = [f.name for f in LEG.fields]


def answer(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Requests joined to their landed response (left: a request without one
    keeps NULL response columns) and the decoded schedule body."""
    picked = landed.select("trip_id", "request_path", "response_id", "fetched_at", "status_code",
                           "body", "fetch_count")
    return decode_schedule(requests.join(picked, ["trip_id", "request_path"], "left"))


def scan_legs(answered: DataFrame, request_columns) -> DataFrame:
    """One row per element of scheduledFlights of each usable response,
    repeats kept; leg times parsed as local timestamps. NULL, non-JSON and
    array-less bodies and empty arrays add no rows."""
    legs = answered.filter("has_flights").select(
        *request_columns, "response_id",
        F.posexplode("sched.scheduledFlights").alias("leg_position", "leg"),
    )
    return legs.select(
        *request_columns, "response_id", "leg_position",
        *[
            (parse_leg_time(F.col("leg." + c)) if c in ("departureTime", "arrivalTime") else F.col("leg." + c)).alias(c)
            for c in LEG_FIELDS
        ],
    )


def outbound_scan(outbound_requests: DataFrame, landed_schedule: DataFrame) -> DataFrame:
    """Legs of the outbound grid's landed responses, with home and hour."""
    return scan_legs(answer(outbound_requests, landed_schedule),
                     ["trip_id", "home", "home_position", "hour", "request_path"])


def inbound_scan(inbound_requests: DataFrame, landed_schedule: DataFrame) -> DataFrame:
    """Legs of the return grid's landed responses, with destination and home.
    Responses for paths no grid asks for are never joined in."""
    return scan_legs(answer(inbound_requests, landed_schedule),
                     ["trip_id", "destination", "home", "home_position", "request_path"])


def return_candidates(inbound_legs: DataFrame, inbound_requests: DataFrame, valid: DataFrame) -> DataFrame:
    """Return legs leaving a reached destination for a home on the trip's
    return date (a semi join: each kept leg as often as it was scanned)."""
    asked = inbound_requests.join(valid.select("trip_id", "inbound_day"), "trip_id").select(
        "trip_id",
        F.col("destination").alias("departureAirportFsCode"),
        F.col("home").alias("arrivalAirportFsCode"),
        F.col("inbound_day").alias("_day"),
    )
    legs = inbound_legs.withColumn("_day", F.to_date("departureTime"))
    return legs.join(asked, ["trip_id", "departureAirportFsCode", "arrivalAirportFsCode", "_day"],
                     "left_semi").drop("_day")
