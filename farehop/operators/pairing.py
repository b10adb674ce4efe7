"""Round trips: pair evening outbound legs with legs leaving their destination.

The pairing reproduces the original search's rules by default:

* the outbound side is legs tagged 'outbound' departing 17:00-21:59; the
  return side is any leg departing 16:00-22:59 from the outbound leg's
  arrival airport, whatever its direction, date or arrival airport;
* repeated rows pair repeatedly;
* ``outbound_flights_per_day`` counts the pairs sharing the outbound leg's
  day of month and route, ``inbound_flights_per_day`` likewise for the return
  leg, and ``is_true_total_price`` is 'Y' when both are 1;
* each fare is rounded half away from zero before the two are added, and a
  missing fare makes the total 0, so unpriced trips rank first.

Options switch on corrected rules (real returns only, after arrival, back
to the same home, exact copies once, counts by full date, unpriced last).

Plan shape. The pair count of a destination is the product of its outbound
and return legs, so a hub destination is a hot key. The per-day counts are
therefore not windows over the joined pairs: pairs per (day, route) of one
side equal that side's legs on the (day, route) times the other side's legs
at the destination, so both counts come from small grouped aggregates that
Spark pre-aggregates map-side. The same aggregates give each destination's
pair count, from which every hot destination gets a number of salt buckets:
its outbound legs are spread over the buckets by a deterministic row tag
and its return legs are replicated into each bucket, so no task emits more
than about ``pairs_per_task`` pairs. Cold destinations use one bucket and are
not replicated.

Across the whole log the pairs outgrow the legs by far, so there they are not
shuffled to be sorted. Legs of a destination with the same fare are gathered
in groups; pairs of groups have one total each, and only they are sorted. Each
is spread out into its pairs where it lands.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehop.config import LOWCOST_CARRIERS, OUTBOUND_PAIR_HOURS, RETURN_PAIR_HOURS
from farehop.functions import fare_int, flight_id, lat_lon_label, lowcost_flag, time_of_day
from farehop.operators.legs import LEG_ATTRIBUTES, ROW_ID, ensure_columns, latest_legs, row_tag, typed_legs
from farehop.sources.storage import stage

# Per-side columns of an itinerary, in output order (without prefix).
SIDE_COLUMNS = [
    "flight_id",
    "departureAirportFsCode", "departure_name", "departure_city", "departure_countryName",
    "departure_latitude", "departure_longitude",
    "arrivalAirportFsCode", "arrival_name", "arrival_city", "arrival_countryName",
    "arrival_latitude", "arrival_longitude",
    "arrival_city_lat_lon",
    "departureDate", "departureTime", "departureHour", "arrivalTime",
    "flightNumber", "carrierFsCode", "carrier_name", "is_lowcost", "direction", "minFare",
]
INBOUND_COLUMNS = ["inbound_" + c for c in SIDE_COLUMNS if c != "arrival_city_lat_lon"]
PAIR_COLUMNS = ["min_total_fare", "outbound_flights_per_day", "inbound_flights_per_day", "is_true_total_price"]
ITINERARY_COLUMNS = ["trip_id"] + SIDE_COLUMNS + INBOUND_COLUMNS + PAIR_COLUMNS

# Options of pair_legs for real returns only, back home, each log row once.
CORRECTED_RULES = dict(require_inbound=True, after_arrival=True, same_home=True, distinct_rows=True,
                       count_by_date=True, unpriced_last=True)

# Legs of one fare that are sorted as one: the pairs of two groups are 16 times
# as many as their legs, and no group has so many that tasks become uneven.
LEGS_PER_GROUP = 32

# Leg columns the pairing reads.
USED_COLUMNS = [
    "trip_id", "carrierFsCode", "flightNumber", "departureAirportFsCode", "arrivalAirportFsCode",
    "departureTime", "arrivalTime", "direction", "minFare", "carrier_name",
    "departure_name", "departure_city", "departure_countryName", "departure_latitude", "departure_longitude",
    "arrival_name", "arrival_city", "arrival_countryName", "arrival_latitude", "arrival_longitude",
]

# The compact itinerary used by the per-trip reports.
ITINERARY_SUMMARY = [
    "trip_id", "flight_id", "departureAirportFsCode", "arrivalAirportFsCode", "arrival_city_lat_lon",
    "departureDate", "departureTime", "departureHour", "carrier_name", "is_lowcost", "minFare",
    "inbound_flight_id", "inbound_departureAirportFsCode", "inbound_arrivalAirportFsCode",
    "inbound_departureDate", "inbound_departureTime", "inbound_departureHour", "inbound_direction",
    "inbound_is_lowcost", "inbound_minFare",
] + PAIR_COLUMNS


def _side(legs: DataFrame, prefix: str, lowcost: Sequence[str], key: str, other: str,
          count_by_date: bool, extra: Sequence[str] = ()) -> DataFrame:
    """Projects one side of the pair: output columns with a prefix, plus the
    hidden join and grouping columns."""
    dep = F.col("departureTime")
    day = F.to_date(dep)
    group_day = day if count_by_date else F.dayofmonth(dep)
    cols = {
        "flight_id": flight_id("carrierFsCode", "flightNumber", day),
        "departureAirportFsCode": F.col("departureAirportFsCode"),
        "departure_name": F.col("departure_name"),
        "departure_city": F.col("departure_city"),
        "departure_countryName": F.col("departure_countryName"),
        "departure_latitude": F.col("departure_latitude"),
        "departure_longitude": F.col("departure_longitude"),
        "arrivalAirportFsCode": F.col("arrivalAirportFsCode"),
        "arrival_name": F.col("arrival_name"),
        "arrival_city": F.col("arrival_city"),
        "arrival_countryName": F.col("arrival_countryName"),
        "arrival_latitude": F.col("arrival_latitude"),
        "arrival_longitude": F.col("arrival_longitude"),
        "arrival_city_lat_lon": lat_lon_label("arrival_latitude", "arrival_longitude", "arrival_city"),
        "departureDate": day,
        "departureTime": time_of_day(dep),
        "departureHour": F.hour(dep).cast("bigint"),
        "arrivalTime": F.col("arrivalTime"),
        "flightNumber": F.col("flightNumber"),
        "carrierFsCode": F.col("carrierFsCode"),
        "carrier_name": F.col("carrier_name"),
        "is_lowcost": lowcost_flag("carrier_name", lowcost),
        "direction": F.col("direction"),
        "minFare": F.col("minFare"),
    }
    names = SIDE_COLUMNS if prefix == "" else [c for c in SIDE_COLUMNS if c != "arrival_city_lat_lon"]
    return legs.select(
        F.col("trip_id").alias(prefix + "trip_id"),
        *[cols[c].alias(prefix + c) for c in names],
        *[F.col(c).alias(prefix + c) for c in extra],
        F.col(key).alias("_dest"),
        F.col(other).alias(prefix + "_other"),
        group_day.alias(prefix + "_gday"),
        fare_int("minFare").alias(prefix + "_fare"),
        F.col("arrivalTime").alias(prefix + "_arr"),
        F.col("departureTime").alias(prefix + "_dep"),
        F.col("_tag").alias(prefix + "_tag"),
    )


def _serving_dates(dep_col: str, days: int) -> F.Column:
    """Outbound dates a return leg can serve: its own date and the
    ``days`` dates before it."""
    day = F.to_date(F.col(dep_col))
    return F.sequence(F.date_sub(day, days), day)


def _buckets(n_o, n_i, pairs_per_task: int):
    """Salt buckets of a key: enough for about ``pairs_per_task`` pairs per
    task, at most the legs of the larger side (which is the one split)."""
    wanted = F.ceil((n_o * n_i).cast("double") / F.lit(float(pairs_per_task))).cast("bigint")
    return F.least(F.greatest(wanted, F.lit(1).cast("bigint")), F.greatest(n_o, n_i)).cast("int")


def _salts(split: F.Column, tag: F.Column, buckets: F.Column) -> F.Column:
    """One salt for a leg of the split side, every salt for the other."""
    return F.explode(F.when(split, F.array(F.pmod(tag, buckets).cast("int")))
                     .otherwise(F.sequence(F.lit(0), buckets - 1)))


def _pairs_after_arrival(o: DataFrame, i: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """For groups of either side's legs, the pairs whose return leaves after
    the outbound leg arrives.

    Running counts cover one row for each distinct time of a key, not one for
    each leg, so a hot destination stays small.
    """
    lands = o.groupBy(*keys, "_gday", "_other", F.col("_arr").alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    leaves = i.groupBy(*keys, "inbound__gday", "inbound__other", F.col("inbound__dep").alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    none = F.lit(0).cast("bigint")
    times = (
        lands.select(*keys, "_at", F.col("_n").alias("_lands"), none.alias("_leaves"))
        .unionByName(leaves.select(*keys, "_at", none.alias("_lands"), F.col("_n").alias("_leaves")))
        .groupBy(*keys, "_at").agg(F.sum("_lands").alias("_lands"), F.sum("_leaves").alias("_leaves"))
    )
    by_time = Window.partitionBy(*keys).orderBy("_at")
    times = times.select(
        *keys, "_at",
        F.sum("_lands").over(by_time.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.sum("_leaves").over(by_time.rowsBetween(1, Window.unboundedFollowing)).alias("_after"),
    )
    return tuple(
        side.join(times, [*keys, "_at"]).withColumn("_pairs", F.col("_n") * F.coalesce(other, none))
        for side, other in ((lands, "_after"), (leaves, "_before"))
    )


def _pair_tasks(per_key: DataFrame, pairs_per_task: int) -> int:
    """Partitions for making the pairs of all keys.

    Adaptive execution would judge the salt buckets by their small input and
    merge them, so the number is stated. It follows from the pairs to be made,
    with room for buckets that hash to the same partition, and is at least the
    session's number of shuffle partitions.
    """
    pairs = per_key.agg(F.sum(F.col("_n_o").cast("double") * F.col("_n_i"))).first()[0] or 0
    return max(int(per_key.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(4 * pairs / pairs_per_task))


def _fare_groups(side: DataFrame, keys: Sequence[str], fare: str, tag: str, columns: Sequence[str], name: str) -> DataFrame:
    """A side's legs in lists of about ``LEGS_PER_GROUP`` with the same key and
    whole fare, as ``name``; ``name_price`` is null for unpriced legs."""
    price = {"_price": F.coalesce(F.col(fare), F.lit(0)), "_priced": F.col(fare).isNotNull()}
    side = side.withColumns(price)
    parts = side.groupBy(*keys, *price).agg(F.ceil(F.count(F.lit(1)) / LEGS_PER_GROUP).alias("_parts"))
    return (
        side.join(parts, [*keys, *price])
        .groupBy(*keys, *price, F.pmod(F.col(tag), F.col("_parts")).alias(f"{name}_part"))
        .agg(F.collect_list(F.struct(*columns)).alias(name))
        .select(*keys, F.when(F.col("_priced"), F.col("_price")).alias(f"{name}_price"), f"{name}_part", name)
    )


def _pairs_by_total(o: DataFrame, i: DataFrame, keys: Sequence[str], columns: Sequence[str], unpriced_last: bool,
                    pairs_per_task: int) -> DataFrame:
    """The pairs of both sides' legs with those of ``columns`` that the sides
    have, in the order of their total."""
    spark, least = o.sparkSession, int(o.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    o = stage(spark, _fare_groups(o, keys, "_fare", "_tag", [c for c in o.columns if c in columns], "_outs"), "outbound-groups")
    i = stage(spark, _fare_groups(i, keys, "inbound__fare", "inbound__tag", [c for c in i.columns if c in columns], "_backs"), "return-groups")

    def sizes(groups, name):
        return groups.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{name}_groups"), F.sum(F.size(name)).alias(f"{name}_legs"))

    # Legs that the pairs of groups hold, copies included, are what is shuffled.
    held = F.col("_outs_legs") * F.col("_backs_groups") + F.col("_backs_legs") * F.col("_outs_groups")
    per_key = sizes(o, "_outs").join(sizes(i, "_backs"), keys).select(
        *keys, held.alias("_held"), (F.col("_outs_legs").cast("double") * F.col("_backs_legs")).alias("_pairs"),
        F.least(F.ceil(held / pairs_per_task), F.greatest("_outs_groups", "_backs_groups")).alias("_buckets"),
        (F.col("_outs_groups") >= F.col("_backs_groups")).alias("_split_out"))
    legs_held, pairs = per_key.agg(F.sum(F.col("_held").cast("double")), F.sum("_pairs")).first()

    def spread(groups, name, split):
        salt = _salts(split, F.xxhash64(f"{name}_price", f"{name}_part"), F.col("_buckets"))
        tasks = max(least, math.ceil(4 * (legs_held or 0) / pairs_per_task))
        return (groups.join(per_key, keys).withColumn("_salt", salt).drop("_held", "_pairs", "_buckets", "_split_out")
                .repartition(tasks, *keys, "_salt"))

    total = F.col("_outs_price") + F.col("_backs_price")
    if not unpriced_last:
        total = F.coalesce(total, F.lit(0))
    # The hash lets a run of equal totals be split over many tasks.
    order = [F.col("_total").asc_nulls_last(), F.col("_tie").asc()]
    return (
        spread(o, "_outs", F.col("_split_out")).join(spread(i, "_backs", ~F.col("_split_out")), [*keys, "_salt"])
        .select(total.alias("_total"), F.xxhash64(*keys, "_outs_price", "_outs_part", "_backs_price", "_backs_part").alias("_tie"), "_outs", "_backs")
        .repartitionByRange(max(least, math.ceil((pairs or 0) / pairs_per_task)), *order)
        .sortWithinPartitions(*order)
        .select("_total", F.explode("_outs").alias("_out"), "_backs")
        .select("_total", "_out", F.explode("_backs").alias("_back"))
        .select("_total", "_out.*", "_back.*")
    )


def pair_legs(
    legs: DataFrame,
    outbound_hours: tuple[int, int] = OUTBOUND_PAIR_HOURS,
    return_hours: tuple[int, int] = RETURN_PAIR_HOURS,
    lowcost: Sequence[str] = LOWCOST_CARRIERS,
    carriers: Iterable[str] | None = None,
    per_trip: bool = True,
    require_inbound: bool = False,
    after_arrival: bool = False,
    same_home: bool = False,
    distinct_rows: bool = False,
    count_by_date: bool = False,
    unpriced_last: bool = False,
    latest_only: bool = False,
    return_within_days: int | None = None,
    pairs_per_task: int = 2_000_000,
    extra: Sequence[str] = (),
    with_stay: bool = False,
    ranked: Sequence[str] | None = None,
) -> DataFrame:
    """All itineraries of ``legs`` with the hidden tie-break columns
    ``_otag`` and ``_itag``; see :func:`round_trips` for the sorted result.
    ``extra`` names further leg columns carried to the output, as ``c`` for
    the outbound leg and ``inbound_c`` for the return leg. ``with_stay`` adds
    ``stay_minutes``, the whole minutes from the arrival to the return.
    ``ranked`` names the columns to return, cheapest pairs first; the pairs are
    then made in that order and never shuffled.

    ``return_within_days`` keeps only returns leaving on the outbound day or
    up to that many days later. The window is an exact range join written as
    an equi-join: each return leg is copied to the N + 1 outbound dates it can
    serve, and the outbound date joins the pairing key."""
    legs = ensure_columns(typed_legs(legs), LEG_ATTRIBUTES)
    legs = legs.filter(F.col("departureTime").isNotNull())
    if carriers is not None:
        legs = legs.filter(F.col("carrier_name").isin(list(carriers)))
    if distinct_rows:
        legs = legs.drop(ROW_ID).distinct()
    if latest_only:
        # Reruns append the same legs again; keep each leg's latest fetch.
        legs = latest_legs(legs.drop(ROW_ID))
    legs = legs.withColumn("_tag", row_tag(legs, USED_COLUMNS))

    hour = F.hour("departureTime")
    is_out = (F.col("direction") == "outbound") & hour.between(*outbound_hours)
    is_ret = hour.between(*return_hours)
    if require_inbound:
        is_ret = is_ret & (F.col("direction") == "inbound")
    legs = legs.filter(is_out | is_ret)

    o = _side(legs.filter(is_out), "", lowcost, "arrivalAirportFsCode", "departureAirportFsCode", count_by_date,
              extra)
    i = _side(legs.filter(is_ret), "inbound_", lowcost, "departureAirportFsCode", "arrivalAirportFsCode",
              count_by_date, extra)

    # Join keys: destination, optionally trip and home (outbound origin equals
    # return arrival).
    keys = ["_dest"]
    if per_trip:
        o = o.withColumn("_trip", F.col("trip_id"))
        i = i.withColumnRenamed("inbound_trip_id", "_trip")
        keys = ["_trip"] + keys
    if same_home:
        o = o.withColumn("_home", F.col("_other"))
        i = i.withColumn("_home", F.col("inbound__other"))
        keys = keys + ["_home"]
    count_keys = list(keys)
    window = return_within_days is not None
    if window:
        o = o.withColumn("_odate", F.to_date("_dep"))
        i = i.withColumn("_odate", F.explode(_serving_dates("inbound__dep", return_within_days)))
        keys = keys + ["_odate"]

    # One pass over the legs gives both sides' per-group counts: every leg is
    # exploded into the group key of each side it qualifies for, and a single
    # partially aggregated count follows. The four uses below share it.
    dep = F.col("departureTime")
    group_day = F.to_date(dep) if count_by_date else F.dayofmonth(dep)

    def side_key(side, dest, other, odate=None):
        fields = [F.lit(side).alias("side")]
        if per_trip:
            fields.append(F.col("trip_id").alias("_trip"))
        fields.append(F.col(dest).alias("_dest"))
        if same_home:
            fields.append(F.col(other).alias("_home"))
        if odate is not None:
            fields.append(odate.alias("_odate"))
        fields += [group_day.alias("_gday"), F.col(other).alias("_other")]
        return F.struct(*fields)

    if window:
        o_keys = F.array(side_key("o", "arrivalAirportFsCode", "departureAirportFsCode", F.to_date(dep)))
        i_keys = F.transform(_serving_dates("departureTime", return_within_days),
                             lambda d: side_key("i", "departureAirportFsCode", "arrivalAirportFsCode", d))
        exploded = (legs.filter(is_out).select(F.explode(o_keys).alias("k"))
                    .unionByName(legs.filter(is_ret).select(F.explode(i_keys).alias("k"))))
    else:
        sides = F.array(
            F.when(is_out, side_key("o", "arrivalAirportFsCode", "departureAirportFsCode")),
            F.when(is_ret, side_key("i", "departureAirportFsCode", "arrivalAirportFsCode")),
        )
        exploded = legs.select(F.explode(F.filter(sides, lambda k: k.isNotNull())).alias("k"))
    counts = (
        exploded.select("k.*")
        .groupBy("side", *keys, "_gday", "_other")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # Stored once: the plan below reads these few rows four times, and the pair
    # total is needed before it can be laid out.
    counts = stage(legs.sparkSession, counts, "pair-counts")
    o_day = counts.filter(F.col("side") == "o").select(*keys, "_gday", "_other", F.col("_n").alias("_n_od"))
    i_day = counts.filter(F.col("side") == "i").select(
        *keys, F.col("_gday").alias("inbound__gday"), F.col("_other").alias("inbound__other"),
        F.col("_n").alias("_n_id"))
    n_o = o_day.groupBy(*keys).agg(F.sum("_n_od").alias("_n_o"))
    n_i = i_day.groupBy(*keys).agg(F.sum("_n_id").alias("_n_i"))
    # A hot key's larger side is spread over the buckets by row tag and the
    # smaller side is copied into every bucket.
    per_key = (
        n_o.join(n_i, keys)
        .withColumn("_buckets", _buckets(F.col("_n_o"), F.col("_n_i"), pairs_per_task))
        .withColumn("_split_out", F.col("_n_o") >= F.col("_n_i"))
    )

    o_info = o_day.join(per_key.select(*keys, "_n_i", "_buckets", "_split_out"), keys)
    i_info = i_day.join(per_key.select(*keys, "_n_o", "_buckets", "_split_out"), keys)
    o2 = o.join(o_info, keys + ["_gday", "_other"])
    i2 = i.join(i_info, keys + ["inbound__gday", "inbound__other"])
    timed = after_arrival or window
    if timed:
        # A time condition breaks the product of a key's legs. The pairs that
        # meet it are counted from the legs, before any is made.
        o_pairs, i_pairs = (
            _pairs_after_arrival(o, i, keys) if after_arrival else
            (o_info.withColumn("_pairs", F.col("_n_od") * F.col("_n_i")), i_info.withColumn("_pairs", F.col("_n_id") * F.col("_n_o")))
        )
        for_out, for_back = count_keys + ["_gday", "_other"], count_keys + ["inbound__gday", "inbound__other"]
        o2 = o2.join(o_pairs.groupBy(*for_out).agg(F.sum("_pairs").cast("bigint").alias("outbound_flights_per_day")), for_out)
        i2 = i2.join(i_pairs.groupBy(*for_back).agg(F.sum("_pairs").cast("bigint").alias("inbound_flights_per_day")), for_back)
    else:
        o2 = o2.withColumn("outbound_flights_per_day", (F.col("_n_od") * F.col("_n_i")).cast("bigint"))
        i2 = i2.withColumn("inbound_flights_per_day", (F.col("_n_id") * F.col("_n_o")).cast("bigint"))
    if ranked is not None:
        needed = {*ranked, "outbound_flights_per_day", "inbound_flights_per_day"}
        needed |= {"_arr", "inbound__dep"} if after_arrival or with_stay else set()
        pairs = _pairs_by_total(o2, i2, keys, needed, unpriced_last, pairs_per_task)
        total = F.col("_total")
    else:
        o2 = o2.withColumn("_salt", _salts(F.col("_split_out"), F.col("_tag"), F.col("_buckets"))).drop("_buckets", "_split_out")
        i2 = i2.withColumn("_salt", _salts(~F.col("_split_out"), F.col("inbound__tag"), F.col("_buckets"))).drop("_buckets", "_split_out")
        tasks = _pair_tasks(per_key, pairs_per_task)
        pairs = o2.repartition(tasks, *keys, "_salt").join(i2.repartition(tasks, *keys, "_salt"), keys + ["_salt"])
        total = F.col("_fare") + F.col("inbound__fare")
        if not unpriced_last:
            total = F.coalesce(total, F.lit(0).cast("bigint"))
    if after_arrival:
        pairs = pairs.filter(F.col("inbound__dep") > F.col("_arr"))

    made = {
        "min_total_fare": total.cast("bigint"),
        "is_true_total_price": F.when((F.col("outbound_flights_per_day") == 1) & (F.col("inbound_flights_per_day") == 1), F.lit("Y"))
        .otherwise(F.lit("N")),
    }
    if with_stay:
        made["stay_minutes"] = F.floor(F.timestamp_diff("SECOND", F.col("_arr"), F.col("inbound__dep")) / 60).cast("bigint")
    columns = ranked if ranked is not None else [
        *ITINERARY_COLUMNS, *[p + c for c in extra for p in ("", "inbound_")], *(["stay_minutes"] if with_stay else [])]
    hidden = [] if ranked is not None else [F.col("_tag").alias("_otag"), F.col("inbound__tag").alias("_itag")]
    return pairs.select(*[made.get(c, F.col(c)).alias(c) for c in columns], *hidden)


def pair_load(legs: DataFrame, per_trip: bool = True, pairs_per_task: int = 2_000_000,
              outbound_hours=OUTBOUND_PAIR_HOURS,
              return_hours=RETURN_PAIR_HOURS) -> DataFrame:
    """Per pairing key: outbound legs, return legs, pairs and the salt
    buckets the pairing will use. A planning report for sizing
    ``pairs_per_task``; it reads only the small per-side aggregates."""
    legs = typed_legs(legs).filter(F.col("departureTime").isNotNull())
    hour = F.hour("departureTime")
    keys = ["trip_id"] if per_trip else []
    o = legs.filter((F.col("direction") == "outbound") & hour.between(*outbound_hours)).groupBy(
        *keys, F.col("arrivalAirportFsCode").alias("destination")).agg(F.count(F.lit(1)).alias("outbound_legs"))
    i = legs.filter(hour.between(*return_hours)).groupBy(
        *keys, F.col("departureAirportFsCode").alias("destination")).agg(F.count(F.lit(1)).alias("return_legs"))
    both = o.join(i, keys + ["destination"])
    return both.withColumn("pairs", F.col("outbound_legs") * F.col("return_legs")).withColumn(
        "buckets", _buckets(F.col("outbound_legs"), F.col("return_legs"), pairs_per_task))


def rank_itineraries(pairs: DataFrame, columns: Sequence[str] = ITINERARY_COLUMNS) -> DataFrame:
    """Cheapest first. Flight ids and the row tags break ties so that the
    range partitioning of the sort can split a run of equal totals (all the
    unpriced trips share total 0) over many tasks."""
    return pairs.orderBy(
        F.col("min_total_fare").asc_nulls_last(),
        F.col("flight_id").asc_nulls_last(),
        F.col("inbound_flight_id").asc_nulls_last(),
        "_otag", "_itag",
    ).select(*columns)


def round_trips(legs: DataFrame, columns: Sequence[str] = ITINERARY_COLUMNS, **options) -> DataFrame:
    """Paired, priced, flagged itineraries of each trip, cheapest first.

    ``legs`` is the leg log (raw texts or typed). Options are those of
    :func:`pair_legs`: hours, carrier allow-list, ``per_trip`` (False pairs
    across the whole log), and the corrected-rule switches.
    """
    if not options.get("per_trip", True):
        return pair_legs(legs, ranked=columns, **options)
    return rank_itineraries(pair_legs(legs, **options), columns)


def round_trips_strict(legs: DataFrame, columns: Sequence[str] = ITINERARY_COLUMNS, **options) -> DataFrame:
    """Round trips with corrected rules: returns tagged 'inbound' only,
    departing after the outbound leg arrives and landing at its departure
    airport; exact copies of a log row once; per-day counts by full date;
    unpriced pairs last with a NULL total."""
    return round_trips(legs, columns, **(CORRECTED_RULES | options))


def departure_windows(legs: DataFrame, outbound_hours=OUTBOUND_PAIR_HOURS,
                      return_hours=RETURN_PAIR_HOURS) -> DataFrame:
    """Legs eligible as evening outbound legs (side 'outbound') and as
    evening return legs (side 'return'); a leg may appear on both sides.
    departureTime is returned as its text."""
    base = legs.select("trip_id", "direction", "departureAirportFsCode", "arrivalAirportFsCode",
                       "departureTime")
    parsed = typed_legs(base.withColumn("_text", F.col("departureTime").cast("string")))
    hour = F.hour("departureTime")
    sides = F.array(
        F.when((F.col("direction") == "outbound") & hour.between(*outbound_hours), F.lit("outbound")),
        F.when(hour.between(*return_hours), F.lit("return")),
    )
    return (
        parsed.filter(F.col("departureTime").isNotNull())
        .select("trip_id", F.explode(F.filter(sides, lambda s: s.isNotNull())).alias("side"),
                "departureAirportFsCode", "arrivalAirportFsCode", F.col("_text").alias("departureTime"))
    )


def route_day_counts(legs: DataFrame, **options) -> DataFrame:
    """Pairs per trip, side, day of month and route: the numbers behind the
    true-total-price flag, from the same per-side aggregates as the pairing
    (never by materialising the pairs)."""
    legs = ensure_columns(typed_legs(legs), LEG_ATTRIBUTES).filter(F.col("departureTime").isNotNull())
    lo, hi = options.get("outbound_hours", OUTBOUND_PAIR_HOURS)
    rlo, rhi = options.get("return_hours", RETURN_PAIR_HOURS)
    hour = F.hour("departureTime")
    o = legs.filter((F.col("direction") == "outbound") & hour.between(lo, hi)).select(
        "trip_id", F.dayofmonth("departureTime").alias("day_of_month"),
        F.col("departureAirportFsCode").alias("from_code"), F.col("arrivalAirportFsCode").alias("to_code"))
    i = legs.filter(hour.between(rlo, rhi)).select(
        "trip_id", F.dayofmonth("departureTime").alias("day_of_month"),
        F.col("departureAirportFsCode").alias("from_code"), F.col("arrivalAirportFsCode").alias("to_code"))
    o_day = o.groupBy("trip_id", "day_of_month", "from_code", "to_code").agg(F.count(F.lit(1)).alias("n"))
    i_day = i.groupBy("trip_id", "day_of_month", "from_code", "to_code").agg(F.count(F.lit(1)).alias("n"))
    n_o = o_day.groupBy("trip_id", F.col("to_code").alias("dest")).agg(F.sum("n").alias("n_o"))
    n_i = i_day.groupBy("trip_id", F.col("from_code").alias("dest")).agg(F.sum("n").alias("n_i"))
    out_side = o_day.join(n_i, (o_day.trip_id == n_i.trip_id) & (o_day.to_code == n_i.dest)).select(
        o_day.trip_id, F.lit("outbound").alias("side"), "day_of_month", "from_code", "to_code",
        (F.col("n") * F.col("n_i")).cast("bigint").alias("pairs"))
    ret_side = i_day.join(n_o, (i_day.trip_id == n_o.trip_id) & (i_day.from_code == n_o.dest)).select(
        i_day.trip_id, F.lit("return").alias("side"), "day_of_month", "from_code", "to_code",
        (F.col("n") * F.col("n_o")).cast("bigint").alias("pairs"))
    return out_side.unionByName(ret_side)
