"""The round trips of a trip that are worth choosing between."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehop.operators import pairing


def weekend_picks(legs: DataFrame) -> DataFrame:
    """Fully priced round trips that no other of their trip beats: none costs
    no more and stays no shorter, and is better in one of the two.

    ``legs`` is the raw leg log. The longest stay at each fare is found first,
    so the running maximum over cheaper fares covers one row for each distinct
    fare of a trip, however many round trips it has.
    """
    pairs = pairing.pair_legs(legs, with_stay=True, **pairing.CORRECTED_RULES).filter("min_total_fare is not null").select(
        "trip_id", F.col("arrivalAirportFsCode").alias("destination"), "flight_id", "inbound_flight_id", "min_total_fare", "stay_minutes"
    )
    longest = pairs.groupBy("trip_id", "min_total_fare").agg(F.max("stay_minutes").alias("stay_minutes"))
    cheaper = Window.partitionBy("trip_id").orderBy("min_total_fare").rowsBetween(Window.unboundedPreceding, -1)
    best = (
        longest.withColumn("_cheaper", F.max("stay_minutes").over(cheaper))
        .filter("_cheaper is null or stay_minutes > _cheaper").drop("_cheaper")
    )
    return pairs.join(best, ["trip_id", "min_total_fare", "stay_minutes"], "left_semi").select(*pairs.columns)
