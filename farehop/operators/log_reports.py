"""Reports over the enriched leg log.

All of them are grouped aggregations that Spark partially aggregates before
the shuffle, so a hot route, trip or group of repeated rows is reduced in
every map task first. Reports about round trips use the pairing's product
identity instead of materialising pairs: per trip and destination the
itineraries are every qualifying outbound leg times every qualifying return
leg, so counts, the cheapest total and the number of cheapest pairs follow
from per-side aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehop.config import LOWCOST_CARRIERS, OUTBOUND_PAIR_HOURS, RETURN_PAIR_HOURS
from farehop.functions import (
    fare_int, fare_number, flight_id, haversine_km, lat_lon_label, lowcost_flag, pair_total,
    parse_fetch_time, parse_leg_time, time_of_day,
)
from farehop.operators.legs import LEG_IDENTITY
from farehop.operators.search import validate_trips

DEP = "_dep"


def _with_dep(log: DataFrame) -> DataFrame:
    return log.withColumn(DEP, parse_leg_time("departureTime"))


def _most_frequent_name(counts: DataFrame, group: Sequence[str], name: str = "carrier_name",
                        count: str = "_c") -> F.Column:
    """Most frequent non-NULL name, ties to the smallest in byte order."""
    return F.min_by(F.col(name), F.when(F.col(name).isNotNull(), F.struct(-F.col(count), F.col(name))))


# Row-level derivations ------------------------------------------------------

def lowcost_flags(log: DataFrame, names: Sequence[str] = LOWCOST_CARRIERS) -> DataFrame:
    return log.select("trip_id", "carrierFsCode", "carrier_name", lowcost_flag("carrier_name", names).alias("is_lowcost"))


def leg_labels(log: DataFrame) -> DataFrame:
    dep = _with_dep(log).filter(F.col(DEP).isNotNull())
    return dep.select(
        "trip_id",
        flight_id("carrierFsCode", "flightNumber", F.to_date(DEP)).alias("flight_id"),
        lat_lon_label("arrival_latitude", "arrival_longitude", "arrival_city").alias("arrival_city_lat_lon"),
    )


def leg_time_parts(log: DataFrame) -> DataFrame:
    dep = _with_dep(log)
    return dep.select(
        "trip_id", "departureTime", F.col(DEP).alias("departure"),
        F.to_date(DEP).alias("departure_date"), time_of_day(DEP).alias("departure_time"),
        F.hour(DEP).cast("bigint").alias("departure_hour"), F.dayofmonth(DEP).alias("day_of_month"),
    )


def total_fare(log: DataFrame) -> DataFrame:
    fare = fare_number("minFare")
    return log.select("trip_id", "minFare", fare.alias("fare")).withColumn(
        "fare_int", fare_int("fare")).withColumn("double_fare", pair_total("fare_int", "fare_int"))


def codeshare_wetlease_legs(log: DataFrame) -> DataFrame:
    shares = F.when(F.col("codeshares").isNull(), F.lit(0)).otherwise(F.size("codeshares"))
    cond = F.coalesce(F.col("isCodeshare"), F.lit(False)) | F.coalesce(F.col("isWetlease"), F.lit(False)) | (shares > 0)
    return log.filter(cond).select(
        "trip_id", "carrierFsCode", "flightNumber", "isCodeshare", "isWetlease",
        F.col("wetleaseOperatorFsCode").alias("operator"), shares.cast("int").alias("codeshare_count"),
    )


def fare_per_km(log: DataFrame) -> DataFrame:
    fare = fare_number("minFare")
    coords = ["departure_latitude", "departure_longitude", "arrival_latitude", "arrival_longitude"]
    rows = log.withColumn("fare", fare).filter(F.col("fare").isNotNull())
    for c in coords:
        rows = rows.filter(F.col(c).isNotNull())
    dist = haversine_km(*coords)
    return rows.select("trip_id", "departureAirportFsCode", "arrivalAirportFsCode", "fare",
                       dist.alias("distance_km")).withColumn(
        "fare_per_km", F.when(F.col("distance_km") != 0, F.col("fare") / F.col("distance_km")))


# Grouped reports ---------------------------------------------------------------

def destination_coverage(log: DataFrame) -> DataFrame:
    dest = (F.when(F.col("direction") == "outbound", F.col("arrivalAirportFsCode"))
            .when(F.col("direction") == "inbound", F.col("departureAirportFsCode")))
    return (
        log.filter(F.col("direction").isin("outbound", "inbound"))
        .groupBy("trip_id", dest.alias("destination"))
        .agg(F.count(F.when(F.col("direction") == "outbound", 1)).alias("outbound_legs"),
             F.count(F.when(F.col("direction") == "inbound", 1)).alias("inbound_legs"))
        .withColumn("both_ways", (F.col("outbound_legs") > 0) & (F.col("inbound_legs") > 0))
    )


def carrier_share(log: DataFrame) -> DataFrame:
    """Carrier shares per home and departure month; exact copies of a row
    count once."""
    home = (F.when(F.col("direction") == "outbound", F.col("departureAirportFsCode"))
            .when(F.col("direction") == "inbound", F.col("arrivalAirportFsCode")))
    rows = (
        log.distinct()
        .withColumn(DEP, parse_leg_time("departureTime"))
        .filter(F.col(DEP).isNotNull() & F.col("direction").isin("outbound", "inbound"))
        .select(home.alias("home"), F.trunc(F.to_date(DEP), "month").alias("month"), "carrierFsCode", "carrier_name")
    )
    per_name = rows.groupBy("home", "month", "carrierFsCode", "carrier_name").agg(F.count(F.lit(1)).alias("_c"))
    per_carrier = per_name.groupBy("home", "month", "carrierFsCode").agg(
        F.sum("_c").alias("legs"), _most_frequent_name(per_name, ["home", "month", "carrierFsCode"]).alias("carrier_name"))
    total = F.sum("legs").over(Window.partitionBy("home", "month"))
    return per_carrier.select("home", "month", "carrierFsCode", "carrier_name", "legs",
                              (F.col("legs") / total).alias("share"))


def lowcost_share_by_route(log: DataFrame, names: Sequence[str] = LOWCOST_CARRIERS) -> DataFrame:
    return (
        log.groupBy("departureAirportFsCode", "arrivalAirportFsCode")
        .agg(F.count(F.lit(1)).alias("legs"),
             F.count(F.when(lowcost_flag("carrier_name", names) == "Y", 1)).alias("lowcost_legs"))
        .withColumn("lowcost_share", F.col("lowcost_legs") / F.col("legs"))
    )


def route_fare_stats(log: DataFrame) -> DataFrame:
    rows = _with_dep(log).filter(F.col(DEP).isNotNull()).withColumn("_fare", fare_number("minFare"))
    return rows.groupBy("departureAirportFsCode", "arrivalAirportFsCode", F.to_date(DEP).alias("departure_date")).agg(
        F.count(F.lit(1)).alias("legs"), F.count("_fare").alias("priced"),
        F.min("_fare").alias("min_fare"), F.avg("_fare").alias("avg_fare"), F.max("_fare").alias("max_fare"))


def unpriced_legs(log: DataFrame) -> DataFrame:
    fare = fare_number("minFare")
    return (
        log.groupBy("trip_id", "direction")
        .agg(F.count(F.lit(1)).alias("legs"), F.count(F.when(fare.isNull(), 1)).alias("unpriced"))
        .withColumn("unpriced_share", F.col("unpriced") / F.col("legs"))
    )


def hourly_departures(log: DataFrame) -> DataFrame:
    rows = _with_dep(log).filter(F.col(DEP).isNotNull())
    return rows.groupBy("departureAirportFsCode", "direction", F.hour(DEP).alias("hour")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("carrierFsCode", "flightNumber", F.to_date(DEP)).alias("distinct_flights"))


def fare_by_lead_time(log: DataFrame) -> DataFrame:
    rows = (
        log.select("direction", parse_leg_time("departureTime").alias("dep"),
                   parse_fetch_time("fetchedAt").alias("fetch"), fare_number("minFare").alias("fare"))
        .filter(F.col("dep").isNotNull() & F.col("fetch").isNotNull() & F.col("fare").isNotNull())
    )
    return rows.groupBy("direction", F.datediff(F.to_date("dep"), F.to_date("fetch")).cast("int").alias("lead_days")).agg(
        F.count(F.lit(1)).alias("legs"), F.avg("fare").alias("avg_fare"), F.median("fare").alias("median_fare"))


def duplicate_runs(log: DataFrame) -> DataFrame:
    """Trips whose log holds a leg appended more than once. Copies are
    counted per leg identity first, so a hot identity is pre-aggregated."""
    identity = ["trip_id", "direction", "carrierFsCode", "flightNumber", "departureAirportFsCode",
                "arrivalAirportFsCode", "departureTime"]
    fetch = parse_fetch_time("fetchedAt")
    per_leg = log.groupBy(*identity).agg(F.count(F.lit(1)).alias("_n"), F.min(fetch).alias("_first"),
                                          F.max(fetch).alias("_last"))
    return (
        per_leg.groupBy("trip_id").agg(
            F.sum("_n").alias("legs"), F.count(F.lit(1)).alias("distinct_legs"),
            F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_legs"),
            F.min("_first").alias("first_fetch"), F.max("_last").alias("last_fetch"))
        .filter(F.col("repeated_legs") > 0)
    )


def log_airport_variants(log: DataFrame) -> DataFrame:
    records = (
        log.select(F.col("departureAirportFsCode").alias("fs"), F.col("departure_name").alias("name"),
                   F.col("departure_latitude").alias("lat"), F.col("departure_longitude").alias("lon"))
        .unionByName(log.select(F.col("arrivalAirportFsCode").alias("fs"), F.col("arrival_name").alias("name"),
                                F.col("arrival_latitude").alias("lat"), F.col("arrival_longitude").alias("lon")))
        .distinct()
    )
    return (
        records.groupBy("fs").agg(F.count(F.lit(1)).alias("variants"),
                                  F.array_sort(F.collect_set("name")).alias("names"))
        .filter(F.col("variants") > 1)
    )


def carrier_fare_ranking(log: DataFrame, names: Sequence[str] = LOWCOST_CARRIERS) -> DataFrame:
    priced = log.withColumn("_fare", fare_number("minFare")).filter(F.col("_fare").isNotNull())
    per_name = priced.groupBy("carrierFsCode", "carrier_name").agg(
        F.count(F.lit(1)).alias("_c"), F.sum("_fare").alias("_s"))
    per_code = per_name.groupBy("carrierFsCode").agg(
        F.sum("_c").alias("priced_legs"), (F.sum("_s") / F.sum("_c")).alias("avg_fare"),
        _most_frequent_name(per_name, ["carrierFsCode"]).alias("_name"))
    # One row per carrier code: a small table, ranked in one window.
    rank = F.rank().over(Window.orderBy("avg_fare"))
    return per_code.select("carrierFsCode", "priced_legs", "avg_fare",
                           lowcost_flag("_name", names).alias("is_lowcost"), rank.cast("int").alias("fare_rank"))


def log_trip_consistency(log: DataFrame, trips: DataFrame) -> DataFrame:
    checked = validate_trips(trips).select("trip_id", F.lit(True).alias("_known"), "valid", "outbound_day",
                                           "inbound_day", "homes")
    rows = log.join(checked, "trip_id", "left").withColumn(DEP, parse_leg_time("departureTime"))
    day = F.to_date(DEP)
    wrong_date = ((F.col("direction") == "outbound") & (day != F.col("outbound_day"))) | (
        (F.col("direction") == "inbound") & (day != F.col("inbound_day")))
    foreign = ((F.col("direction") == "outbound") & ~F.array_contains("homes", F.col("departureAirportFsCode"))) | (
        (F.col("direction") == "inbound") & ~F.array_contains("homes", F.col("arrivalAirportFsCode")))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_trip"))
        .when(~F.col("valid"), F.lit("invalid_trip"))
        .when(F.col(DEP).isNull(), F.lit("bad_time"))
        .when(F.coalesce(wrong_date, F.lit(False)), F.lit("wrong_date"))
        .when(F.coalesce(foreign, F.lit(False)), F.lit("foreign_home"))
    )
    return rows.select("trip_id", "direction", "departureAirportFsCode", "arrivalAirportFsCode", "departureTime",
                       reason.alias("reason")).filter(F.col("reason").isNotNull())


# Round-trip reports without materialising pairs ---------------------------------

def _pair_sides(log: DataFrame, outbound_hours=OUTBOUND_PAIR_HOURS, return_hours=RETURN_PAIR_HOURS):
    rows = _with_dep(log).filter(F.col(DEP).isNotNull()).withColumn("_fint", fare_int(fare_number("minFare")))
    hour = F.hour(DEP)
    o = rows.filter((F.col("direction") == "outbound") & hour.between(*outbound_hours)).select(
        "trip_id", F.col("arrivalAirportFsCode").alias("destination"), F.to_date(DEP).alias("departureDate"), "_fint")
    i = rows.filter(hour.between(*return_hours)).select(
        "trip_id", F.col("departureAirportFsCode").alias("destination"), "_fint")
    return o, i


def _side_stats(side: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Per group: legs, priced legs, least integer fare and how many priced
    legs have it."""
    per_fare = side.groupBy(*keys, "_fint").agg(F.count(F.lit(1)).alias("_n"))
    return per_fare.groupBy(*keys).agg(
        F.sum("_n").alias(prefix + "legs"),
        F.sum(F.when(F.col("_fint").isNotNull(), F.col("_n")).otherwise(0)).alias(prefix + "priced"),
        F.min("_fint").alias(prefix + "min"),
        F.min_by(F.col("_n"), F.col("_fint")).alias(prefix + "at_min"),
    )


def destination_price_stats(log: DataFrame, by_date: bool = False) -> DataFrame:
    """Per trip and destination (and outbound date with ``by_date``): pairs,
    priced pairs, the cheapest priced total and the number of priced pairs
    at that total."""
    o, i = _pair_sides(log)
    okeys = ["trip_id", "destination"] + (["departureDate"] if by_date else [])
    so = _side_stats(o, okeys, "o_")
    si = _side_stats(i, ["trip_id", "destination"], "i_")
    both = so.join(si, ["trip_id", "destination"])
    return both.select(
        *okeys,
        (F.col("o_legs") * F.col("i_legs")).alias("pairs"),
        (F.col("o_priced") * F.col("i_priced")).alias("priced_pairs"),
        (F.col("o_min") + F.col("i_min")).alias("min_total_fare"),
        (F.col("o_at_min") * F.col("i_at_min")).alias("cheapest_pairs"),
    )


def cheapest_trip_per_destination(log: DataFrame) -> DataFrame:
    stats = destination_price_stats(log).filter(F.col("priced_pairs") > 0)
    return stats.select("trip_id", "destination", "min_total_fare", "cheapest_pairs",
                        F.col("priced_pairs").alias("pairs"))


def weekend_price_calendar(log: DataFrame) -> DataFrame:
    stats = destination_price_stats(log, by_date=True).filter(F.col("priced_pairs") > 0)
    return stats.groupBy("departureDate", "destination").agg(
        F.min("min_total_fare").alias("min_total_fare"), F.count(F.lit(1)).alias("trips"),
        F.sum("priced_pairs").alias("pairs"))


def trip_summary(log: DataFrame, trips: DataFrame) -> DataFrame:
    per_trip = log.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct(F.when(F.col("direction") == "outbound", F.col("arrivalAirportFsCode"))).alias("destinations"))
    stats = destination_price_stats(log).groupBy("trip_id").agg(
        F.sum("pairs").alias("itineraries"), F.sum("priced_pairs").alias("priced_itineraries"),
        F.min(F.when(F.col("priced_pairs") > 0, F.col("min_total_fare"))).alias("cheapest"))
    dates = validate_trips(trips).select("trip_id", F.col("outbound_day").alias("outbound_date"),
                                         F.col("inbound_day").alias("inbound_date"))
    return (
        per_trip.join(stats, "trip_id", "left").join(dates, "trip_id", "left")
        .select("trip_id", "outbound_date", "inbound_date", "legs", "destinations",
                F.coalesce("itineraries", F.lit(0)).cast("bigint").alias("itineraries"),
                F.coalesce("priced_itineraries", F.lit(0)).cast("bigint").alias("priced_itineraries"),
                F.col("cheapest").cast("bigint").alias("cheapest"))
    )


def top_trips_per_trip(log: DataFrame, k: int = 10) -> DataFrame:
    """The k cheapest fully priced round trips of each trip, ordered by total,
    then flight_id, then inbound_flight_id.

    A pair can only be among a trip's k first if its outbound leg is among
    the k first of its destination by (fare, flight_id) and its return leg
    among the k first by (fare, inbound_flight_id): otherwise k pairs with the
    same partner sort before it. Each side is therefore cut to k legs per
    trip and destination before pairing, so at most k * k pairs per
    destination are formed; the row_number filters become per-group limits
    that Spark also applies before the shuffle.
    """
    rows = _with_dep(log).filter(F.col(DEP).isNotNull()).withColumn("_fint", fare_int(fare_number("minFare")))
    rows = rows.filter(F.col("_fint").isNotNull())
    hour = F.hour(DEP)
    fid = flight_id("carrierFsCode", "flightNumber", F.to_date(DEP))
    o = rows.filter((F.col("direction") == "outbound") & hour.between(*OUTBOUND_PAIR_HOURS)).select(
        "trip_id", F.col("arrivalAirportFsCode").alias("_dest"), fid.alias("flight_id"), F.col("_fint").alias("_of"))
    i = rows.filter(hour.between(*RETURN_PAIR_HOURS)).select(
        "trip_id", F.col("departureAirportFsCode").alias("_dest"), fid.alias("inbound_flight_id"),
        F.col("_fint").alias("_if"))
    wo = Window.partitionBy("trip_id", "_dest").orderBy("_of", F.col("flight_id").asc_nulls_last())
    wi = Window.partitionBy("trip_id", "_dest").orderBy("_if", F.col("inbound_flight_id").asc_nulls_last())
    o = o.withColumn("_r", F.row_number().over(wo)).filter(F.col("_r") <= k).drop("_r")
    i = i.withColumn("_r", F.row_number().over(wi)).filter(F.col("_r") <= k).drop("_r")
    pairs = o.join(i, ["trip_id", "_dest"]).withColumn("min_total_fare", (F.col("_of") + F.col("_if")).cast("bigint"))
    w = Window.partitionBy("trip_id").orderBy("min_total_fare", F.col("flight_id").asc_nulls_last(),
                                              F.col("inbound_flight_id").asc_nulls_last())
    return (
        pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        .select("trip_id", F.col("rank").cast("int"), "flight_id", "inbound_flight_id", "min_total_fare")
    )


def log_differences(logs: dict[str, DataFrame]) -> DataFrame:
    """Legs that only one of two logs holds, with its name and its number of
    rows for the leg.

    Legs are the same when their identity is, by the texts as logged. Each log
    is counted by identity in every task first, so repeated rows stay cheap.
    """
    (one, left), (other, right) = logs.items()
    rows = left.select(*LEG_IDENTITY, F.lit(1).alias("_left"), F.lit(0).alias("_right")).unionByName(
        right.select(*LEG_IDENTITY, F.lit(0).alias("_left"), F.lit(1).alias("_right")))
    counts = rows.groupBy(*LEG_IDENTITY).agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
    return counts.filter("_left = 0 or _right = 0").select(
        *LEG_IDENTITY, F.when(F.col("_left") > 0, one).otherwise(other).alias("held_by"),
        F.greatest("_left", "_right").alias("appended"))
