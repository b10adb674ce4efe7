"""Enriching legs with their fare, direction, airports and carrier.

Each lookup is a left join keyed by trip and code; Spark's adaptive
execution broadcasts a dimension when its measured size is small and falls
back to a shuffle join otherwise, so no dimension is broadcast blindly.
Dimension attributes are prefixed ``departure_``, ``arrival_`` and
``carrier_``, the code itself included, and win over leg columns of the same
name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.schemas import AIRLINE_ATTRS, AIRPORT_ATTRS

MISSING_POLICIES = ("drop_trip", "error", "null")


def _prefixed(dim: DataFrame, attrs, prefix: str) -> DataFrame:
    return dim.select(F.col("trip_id").alias("_dim_trip"), *[F.col(a).alias(prefix + a) for a in attrs])


def add_fares(legs: DataFrame, priced: DataFrame) -> DataFrame:
    """minFare from the priced request of the leg's trip, route and
    departure date; NULL when the request has no usable first quote."""
    fares = priced.select(
        F.col("trip_id").alias("_f_trip"), F.col("from_code").alias("_f_from"), F.col("to_code").alias("_f_to"),
        F.col("departure_date").alias("_f_date"), F.col("min_fare").alias("minFare"),
    )
    cond = (
        (legs["trip_id"] == fares["_f_trip"])
        & (legs["departureAirportFsCode"] == fares["_f_from"])
        & (legs["arrivalAirportFsCode"] == fares["_f_to"])
        & (F.to_date(legs["departureTime"]) == fares["_f_date"])
    )
    base = legs.drop("minFare") if "minFare" in legs.columns else legs
    return base.join(fares, cond, "left").drop("_f_trip", "_f_from", "_f_to", "_f_date")


def add_dimensions(legs: DataFrame, airports: DataFrame, airlines: DataFrame, on_missing: str = "drop_trip") -> DataFrame:
    """Departure and arrival airport and carrier attributes of each leg.

    on_missing: 'drop_trip' removes every leg of a trip that has a leg with
    an airport or carrier its dimensions lack; 'error' fails the job on such
    a leg; 'null' keeps the leg with NULL attributes.
    """
    if on_missing not in MISSING_POLICIES:
        raise ValueError(f"on_missing must be one of {MISSING_POLICIES}")
    prefixed = [p + a for p in ("departure_", "arrival_") for a in AIRPORT_ATTRS] + ["carrier_" + a for a in AIRLINE_ATTRS]
    out = legs.drop(*[c for c in prefixed if c in legs.columns])
    for prefix, code in (("departure_", "departureAirportFsCode"), ("arrival_", "arrivalAirportFsCode")):
        dim = _prefixed(airports, AIRPORT_ATTRS, prefix)
        out = out.join(dim, (out["trip_id"] == dim["_dim_trip"]) & (out[code] == dim[prefix + "fs"]), "left").drop("_dim_trip")
    dim = _prefixed(airlines, AIRLINE_ATTRS, "carrier_")
    out = out.join(dim, (out["trip_id"] == dim["_dim_trip"]) & (out["carrierFsCode"] == dim["carrier_fs"]), "left").drop("_dim_trip")

    missing = F.col("departure_fs").isNull() | F.col("arrival_fs").isNull() | F.col("carrier_fs").isNull()
    if on_missing == "null":
        return out
    if on_missing == "error":
        return out.filter(F.when(missing, F.raise_error(F.concat(
            F.lit("leg with an unknown airport or carrier in trip "), F.col("trip_id").cast("string")))).isNull())
    broken = out.filter(missing).select("trip_id").distinct()
    return out.join(broken, "trip_id", "left_anti")


def enrich_legs(legs: DataFrame, priced: DataFrame, airports: DataFrame, airlines: DataFrame,
                direction: str | None = None, on_missing: str = "drop_trip") -> DataFrame:
    """Fare, direction (when given), airports and carrier of each leg."""
    out = add_fares(legs, priced)
    if direction is not None:
        out = out.withColumn("direction", F.lit(direction))
    return add_dimensions(out, airports, airlines, on_missing)
