"""A hand-computed case for the round-trip pairing, on made-up legs, covering each of its rules:
hour bounds on both sides, returns to another home, fare rounding before the
sum, missing fares ranking first, per-day pair counts, a home-to-home leg
whose "return" is another outbound leg, and day-of-month grouping across months.
"""

import pytest

from farehop.operators import pairing

# name, from, to, departure, direction, fare, flight number
LEGS = [
    ("o1", "STN", "AAA", "2019-06-14T17:00:00.000", "outbound", "20.0", "10"),
    ("i1", "AAA", "LTN", "2019-06-16T22:59:00.000", "inbound", "30.0", "20"),
    ("x1", "STN", "AAA", "2019-06-14T16:59:00.000", "outbound", "20.0", "30"),
    ("x2", "STN", "AAA", "2019-06-14T22:00:00.000", "outbound", "20.0", "31"),
    ("x3", "AAA", "LTN", "2019-06-16T15:59:00.000", "inbound", "30.0", "32"),
    ("x4", "AAA", "LTN", "2019-06-16T23:00:00.000", "inbound", "30.0", "33"),
    ("o2", "LGW", "BBB", "2019-06-14T18:00:00.000", "outbound", "12.5", "11"),
    ("o3", "LGW", "BBB", "2019-06-14T21:59:00.000", "outbound", "12.5", "12"),
    ("i2", "BBB", "LGW", "2019-06-16T16:00:00.000", "inbound", "10.5", "21"),
    ("i3", "BBB", "STN", "2019-06-16T19:00:00.000", "inbound", "NaN", "22"),
    ("o4", "SEN", "LCY", "2019-06-14T20:00:00.000", "outbound", "40.0", "13"),
    ("o5", "LCY", "CCC", "2019-06-14T17:30:00.000", "outbound", "5.0", "14"),
    ("o6", "STN", "DDD", "2019-06-14T19:00:00.000", "outbound", "10.0", "15"),
    ("o7", "STN", "DDD", "2019-07-14T19:00:00.000", "outbound", "11.0", "16"),
    ("i4", "DDD", "STN", "2019-06-16T19:00:00.000", "inbound", "10.0", "23"),
]

EXPECTED = [
    ("o2", "i3", 0, 4, 2, "N"),
    ("o3", "i3", 0, 4, 2, "N"),
    ("o6", "i4", 20, 2, 2, "N"),
    ("o7", "i4", 21, 2, 2, "N"),
    ("o2", "i2", 24, 4, 2, "N"),
    ("o3", "i2", 24, 4, 2, "N"),
    ("o4", "o5", 45, 1, 1, "Y"),
    ("o1", "i1", 50, 1, 1, "Y"),
]


def legs_frame(spark, legs=LEGS, copies=1):
    rows = []
    for _ in range(copies):
        for name, a, b, dep, direction, fare, number in legs:
            arr = dep[:11] + "23:59:00.000"
            rows.append((1, "FR", number, a, b, dep, arr, fare, direction, "Ryanair", "City " + b, 50.0, 1.5))
    return spark.createDataFrame(rows, "trip_id bigint, carrierFsCode string, flightNumber string, "
                                 "departureAirportFsCode string, arrivalAirportFsCode string, departureTime string, "
                                 "arrivalTime string, minFare string, direction string, carrier_name string, "
                                 "arrival_city string, arrival_latitude double, arrival_longitude double")


def name_of(flight):
    number = flight.split(" ")[0][2:]
    return {leg[6]: leg[0] for leg in LEGS}[number]


@pytest.mark.parametrize("buckets", [2_000_000, 1])
def test_golden_order_and_values(spark, buckets):
    rows = pairing.round_trips(legs_frame(spark), pairs_per_task=buckets).collect()
    got = [(name_of(r.flight_id), name_of(r.inbound_flight_id), r.min_total_fare, r.outbound_flights_per_day,
            r.inbound_flights_per_day, r.is_true_total_price) for r in rows]
    assert got == EXPECTED


def test_output_columns_and_labels(spark):
    df = pairing.round_trips(legs_frame(spark))
    assert len(df.columns) == 52 and df.columns[0] == "trip_id"
    first = df.first()
    assert first.departureTime == "18:00:00" and first.departureHour == 18
    assert first.arrival_city_lat_lon == "50,1.5 (City BBB)"
    assert first.is_lowcost == "Y" and first.inbound_minFare is None


def test_repeated_batch_quadruples_itineraries(spark):
    once = pairing.round_trips(legs_frame(spark)).count()
    twice = pairing.round_trips(legs_frame(spark, copies=2)).count()
    assert twice == 4 * once


def test_strict_rules(spark):
    extra = LEGS + [("i5", "BBB", "LGW", "2019-06-14T20:00:00.000", "inbound", "1.0", "24")]
    rows = pairing.round_trips_strict(legs_frame(spark, extra, copies=2)).collect()
    got = [(name_of(r.flight_id), name_of(r.inbound_flight_id), r.min_total_fare, r.outbound_flights_per_day,
            r.inbound_flights_per_day) for r in rows]
    # Real returns to the same airport, after arrival (i5 leaves before o2 lands),
    # copies once, counted by full date.
    assert got == [("o6", "i4", 20, 1, 1), ("o2", "i2", 24, 2, 2), ("o3", "i2", 24, 2, 2)]


def test_route_day_counts_match_pairs(spark):
    legs = legs_frame(spark)
    counts = {(r.side, r.day_of_month, r.from_code, r.to_code): r.pairs
              for r in pairing.route_day_counts(legs).collect()}
    assert counts[("outbound", 14, "LGW", "BBB")] == 4
    assert counts[("outbound", 14, "STN", "DDD")] == 2
    assert counts[("return", 16, "BBB", "STN")] == 2


def hub_log(spark):
    """A made-up log where one destination carries a third of the outbound legs
    and many returns, with exact copies of some rows."""
    rows = []
    for n in range(300):
        dest = "HUB" if n % 3 == 0 else f"D{n % 17:02d}"
        rows.append((1, "FR", str(1000 + n), "STN", dest, f"2019-06-14T{17 + n % 5}:{n % 60:02d}:00.000",
                     f"{10 + n % 40}.5", "outbound"))
    for n in range(120):
        src = "HUB" if n % 2 == 0 else f"D{n % 17:02d}"
        rows.append((1, "U2", str(5000 + n), src, "LTN", f"2019-06-16T{16 + n % 7}:{n % 60:02d}:00.000",
                     "NaN" if n % 9 == 0 else f"{20 + n % 30}.0", "inbound"))
    rows += rows[:30]
    df = spark.createDataFrame(rows, "trip_id bigint, carrierFsCode string, flightNumber string, "
                               "departureAirportFsCode string, arrivalAirportFsCode string, departureTime string, "
                               "minFare string, direction string")
    return df.withColumn("arrivalTime", df.departureTime).withColumn("carrier_name", df.carrierFsCode)


def brute_force(rows):
    """Pairs by nested loops over plain Python rows."""
    def hour(t):
        return int(t[11:13])
    out = [r for r in rows if r.direction == "outbound" and 17 <= hour(r.departureTime) <= 21]
    ret = [r for r in rows if 16 <= hour(r.departureTime) <= 22]
    pairs = []
    for o in out:
        for i in ret:
            if o.trip_id == i.trip_id and o.arrivalAirportFsCode == i.departureAirportFsCode:
                fo = None if o.minFare == "NaN" else int(float(o.minFare) + 0.5)
                fi = None if i.minFare == "NaN" else int(float(i.minFare) + 0.5)
                pairs.append((o.carrierFsCode + o.flightNumber + " " + o.departureTime[:10],
                              i.carrierFsCode + i.flightNumber + " " + i.departureTime[:10],
                              0 if fo is None or fi is None else fo + fi))
    from collections import Counter
    return Counter(pairs)


def test_hot_destination_is_salted_and_exact(spark):
    from collections import Counter
    log = hub_log(spark)
    load = {r.destination: r.buckets for r in pairing.pair_load(log, pairs_per_task=200).collect()}
    assert load["HUB"] > 10 and max(v for k, v in load.items() if k != "HUB") < load["HUB"]
    got = Counter((r.flight_id, r.inbound_flight_id, r.min_total_fare)
                  for r in pairing.round_trips(log, pairs_per_task=200).collect())
    assert got == brute_force(log.collect())


def test_latest_only_ignores_rerun_copies(spark):
    from pyspark.sql import functions as F
    once = legs_frame(spark).withColumn("fetchedAt", F.lit("2019-06-01 10:00:00"))
    rerun = legs_frame(spark).withColumn("fetchedAt", F.lit("2019-06-02 10:00:00")).withColumn(
        "minFare", F.lit("99.0"))
    got = pairing.round_trips(once.unionByName(rerun), latest_only=True).collect()
    assert len(got) == len(EXPECTED)
    assert {r.minFare for r in got} == {99.0}


def test_return_heavy_hot_destination_is_salted_and_exact(spark):
    from collections import Counter
    from pyspark.sql import functions as F
    # Made-up log: few outbound legs reach the hub and many legs leave it.
    log = hub_log(spark)
    extra = log.filter(F.col("direction") == "inbound").withColumn("flightNumber", F.concat(F.lit("9"), "flightNumber"))
    heavy = log.unionByName(extra).unionByName(extra.withColumn("flightNumber", F.concat(F.lit("8"), "flightNumber")))
    heavy = heavy.filter((F.col("direction") == "inbound") | (F.col("flightNumber").cast("int") % 4 == 0))
    load = {r.destination: (r.outbound_legs, r.return_legs, r.buckets)
            for r in pairing.pair_load(heavy, pairs_per_task=100).collect()}
    assert load["HUB"][1] > load["HUB"][0] and load["HUB"][2] > 1
    got = Counter((r.flight_id, r.inbound_flight_id, r.min_total_fare)
                  for r in pairing.round_trips(heavy, pairs_per_task=100).collect())
    assert got == brute_force(heavy.collect())


def test_hot_destination_is_paired_by_many_tasks(spark):
    from pyspark.sql import functions as F
    log = hub_log(spark)
    pairs = pairing.pair_legs(log, pairs_per_task=200)
    per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) >= 6 and max(per_task) < sum(per_task) / 2


def test_pairing_tasks_follow_the_pairs_not_the_session(spark):
    from pyspark.sql import functions as F
    # Made-up log: 5,000 legs reach one hub and 5,000 leave it.
    n = F.col("id")
    log = spark.range(10_000).select(
        F.lit(1).cast("long").alias("trip_id"), F.lit("XX").alias("carrierFsCode"), n.cast("string").alias("flightNumber"),
        F.when(n < 5000, "STN").otherwise("HUB").alias("departureAirportFsCode"), F.when(n < 5000, "HUB").otherwise("STN").alias("arrivalAirportFsCode"),
        F.lit("2026-05-01T18:00:00.000").alias("departureTime"), F.lit("2026-05-01T19:00:00.000").alias("arrivalTime"),
        F.when(n < 5000, "outbound").otherwise("inbound").alias("direction"), F.lit("10.0").alias("minFare"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        pairs = pairing.pair_legs(log, pairs_per_task=2_000_000).select("flight_id")
        per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(per_task) == 25_000_000 and max(per_task) < 3 * 2_000_000


def test_whole_log_pairs_are_sorted_without_a_shuffle_of_pairs(spark):
    from collections import Counter
    from test_plans import plan_of
    log = hub_log(spark)
    found = pairing.round_trips(log, ["flight_id", "inbound_flight_id", "min_total_fare"], per_trip=False, pairs_per_task=200)
    plan = plan_of(found)
    assert plan.index("Generate explode(") < plan.index("Exchange")  # groups are sorted first and spread out last
    rows = found.collect()
    assert [r.min_total_fare for r in rows] == sorted(r.min_total_fare for r in rows)
    assert Counter(map(tuple, rows)) == brute_force(log.collect())


def test_pairs_within_some_days_are_sorted_without_a_shuffle_of_pairs(spark):
    from collections import Counter
    from test_plans import plan_of
    log = hub_log(spark)  # every return leaves two days after the outbound legs
    found = {days: pairing.round_trips(log, ["flight_id", "inbound_flight_id", "min_total_fare"], per_trip=False, return_within_days=days)
             for days in (1, 2)}
    plan = plan_of(found[2])
    assert plan.index("Generate explode(") < plan.index("Exchange")
    rows = found[2].collect()
    assert [r.min_total_fare for r in rows] == sorted(r.min_total_fare for r in rows)
    assert Counter(map(tuple, rows)) == brute_force(log.collect()) and found[1].count() == 0
