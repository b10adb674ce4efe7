"""Destinations that a collection run offers, and what changed since the run before."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehop.config import OUTBOUND_PAIR_HOURS, RETURN_PAIR_HOURS
from farehop.functions import fare_int
from farehop.operators.legs import typed_legs


def run_offers(log: DataFrame) -> DataFrame:
    """Each run's destinations that a round trip reaches, with the least total
    of the fully priced ones (NULL if there is none).

    Legs pair as in :func:`farehop.operators.pairing.round_trips_strict`, but no
    pair is made: the cheapest way there that has landed by a time is a running
    minimum, which the returns leaving later add their fare to. The running
    minimum covers one row for each distinct time, however many legs a
    destination has.
    """
    hour = F.hour("departureTime")
    there = (F.col("direction") == "outbound") & hour.between(*OUTBOUND_PAIR_HOURS)
    back = (F.col("direction") == "inbound") & hour.between(*RETURN_PAIR_HOURS)
    pick = lambda out, inb: F.when(F.col("there"), F.col(out)).otherwise(F.col(inb))
    legs = typed_legs(log.select(
        "run_id", "trip_id", "direction", "departureAirportFsCode", "arrivalAirportFsCode", "departureTime", "arrivalTime", "minFare",
    )).filter(there | back).withColumn("there", there)
    places = ["run_id", "trip_id", "destination", "home"]
    times = (
        legs.select(
            "run_id", "trip_id", pick("arrivalAirportFsCode", "departureAirportFsCode").alias("destination"),
            pick("departureAirportFsCode", "arrivalAirportFsCode").alias("home"),
            pick("arrivalTime", "departureTime").alias("at"), "there", fare_int("minFare").alias("fare"),
        )
        .filter("destination is not null and home is not null and at is not null")
        .groupBy(*places, "at").agg(
            F.max("there").alias("lands"), F.min("there").alias("only_lands"),
            F.min(F.when(F.col("there"), F.col("fare"))).alias("fare_there"),
            F.min(F.when(~F.col("there"), F.col("fare"))).alias("fare_back"),
        )
    )
    earlier = Window.partitionBy(*places).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        times.withColumns({"landed": F.max("lands").over(earlier), "cheapest": F.min("fare_there").over(earlier)})
        .filter("landed and not only_lands")
        .groupBy("run_id", "trip_id", "destination").agg(F.min(F.col("cheapest") + F.col("fare_back")).alias("total"))
    )


def destination_updates(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Destinations whose offer differs from that of the trip's run before.

    Finished runs count, by their start and then their id; one that found
    nothing still does. Each offer is sent to its own run and to the next one,
    where the two meet in one grouping.
    """
    by_start = Window.partitionBy("trip_id").orderBy("started_at", "run_id")
    steps = runs.filter("finished_at is not null").select(
        "trip_id", "run_id", F.lag("run_id").over(by_start).alias("previous_run_id"), F.lead("run_id").over(by_start).alias("next_run_id"))
    offers = run_offers(log).join(steps, ["run_id", "trip_id"])
    side = lambda now, run, previous: F.struct(
        F.col(run).alias("run_id"), F.col(previous).alias("previous_run_id"),
        F.when(F.lit(now), F.col("total")).alias("total"), F.when(F.lit(not now), F.col("total")).alias("previous_total"),
        F.lit(now).alias("available"),
    )
    sides = F.array(side(True, "run_id", "previous_run_id"), side(False, "next_run_id", "run_id"))
    return (
        offers.select("trip_id", "destination", F.explode(sides).alias("side")).select("trip_id", "destination", "side.*")
        .filter("run_id is not null and previous_run_id is not null")
        .groupBy("run_id", "previous_run_id", "trip_id", "destination")
        .agg(F.max("previous_total").alias("previous_total"), F.max("total").alias("total"), F.max("available").alias("available"))
        .filter(~F.col("previous_total").eqNullSafe(F.col("total")))
    )
