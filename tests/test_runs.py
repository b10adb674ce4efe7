"""Jobs that follow recorded collection runs, and picks and calls, against plain versions of their rules."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from farehop import jobs
from farehop.operators import forecast, offers, pairing
from farehop.plans.collect import collect
from farehop.sources.tables import read_table
from oracle import canon


def bag(df):
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def at(hour):
    return dt.datetime(2025, 1, 1, hour)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_run_collects_what_had_landed_at_its_start(spark, folder):
    base = data_dir(folder)
    recorded = read_table(spark, base, "collection_runs")
    got = jobs.collect_runs(spark, base).cache()
    most = recorded.join(recorded.groupBy("trip_id").count().filter("count > 1"), "trip_id").orderBy("trip_id", "run_id").limit(3).collect()
    assert most
    for run in most:
        trip = lambda name: read_table(spark, base, name).filter(F.col("trip_id") == run.trip_id)
        landed = lambda name: trip(name).filter(F.col("fetched_at") <= F.lit(run.started_at))
        alone = collect(trip("trips"), landed("schedule_responses"), landed("fare_responses"))
        mine = got.filter(F.col("run_id") == run.run_id)
        assert bag(mine.select(*jobs.COLLECTED_COLUMNS)) == bag(alone.legs.select(*jobs.COLLECTED_COLUMNS))
        assert {r.fetchedAt for r in mine.collect()} <= {run.started_at}
    got.unpersist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_picks_are_the_round_trips_that_none_beats(spark, folder):
    base = data_dir(folder)
    columns = ["trip_id", "arrivalAirportFsCode", "flight_id", "inbound_flight_id", "min_total_fare", "arrivalTime",
               "inbound_departureDate", "inbound_departureTime"]
    pairs = pairing.round_trips_strict(read_table(spark, base, "leg_log"), columns).filter("min_total_fare is not null")
    trips = defaultdict(list)
    for r in pairs.collect():
        leaves = dt.datetime.combine(r.inbound_departureDate, dt.time.fromisoformat(r.inbound_departureTime))
        stay = (leaves - r.arrivalTime) // dt.timedelta(minutes=1)
        trips[r.trip_id].append((r.trip_id, r.arrivalAirportFsCode, r.flight_id, r.inbound_flight_id, r.min_total_fare, stay))
    want = Counter()
    for rows in trips.values():
        values = {row[4:] for row in rows}
        beaten = {v for v in values if any(w != v and w[0] <= v[0] and w[1] >= v[1] for w in values)}
        want.update(tuple(map(canon, row)) for row in rows if row[4:] not in beaten)
    assert want and bag(jobs.weekend_picks(spark, base)) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calls_to_make_are_paths_without_any_usable_response(spark, folder):
    base = data_dir(folder)
    rejected = {(r.trip_id, r.kind, r.request_path) for r in jobs.rejected_requests(spark, base).collect()}
    fetches = {kind: Counter((r.trip_id, r.request_path) for r in read_table(spark, base, name).select("trip_id", "request_path").collect())
               for kind, name in (("schedule", "schedule_responses"), ("fare", "fare_responses"))}
    asking = defaultdict(set)
    for kind in ("outbound", "inbound", "fare"):
        for r in getattr(jobs, f"{kind}_requests")(spark, base).collect():
            if r.request_path is not None:
                asking[kind, r.request_path].add(r.trip_id)
    want = {}
    for (kind, path), trips in asking.items():
        if all((trip, kind, path) in rejected for trip in trips):
            api = fetches["fare" if kind == "fare" else "schedule"]
            want[kind, path] = (len(trips), sum(api[trip, path] for trip in trips))
    got = jobs.calls_to_make(spark, base).collect()
    assert {(r.kind, r.request_path): (r.trips, r.attempts) for r in got} == want and len(got) == len(want)


def test_outlook_has_each_day_left(spark):
    log, recorded = (read_table(spark, data_dir("sf0.001"), name) for name in ("run_log", "collection_runs"))
    days = {}
    for r in forecast.with_forecasts(log, recorded)[1].collect():
        days.setdefault((r.trip_id, r.from_code, r.to_code, r.departure_date, r.started_at), []).append(r.days_left)
    assert days and all(sorted(left) == list(range((key[3] - key[4].date()).days)) for key, left in days.items())


def test_destination_updates(spark):
    """Three finished runs and a stopped one, made up for this test."""
    there = lambda run, fare, to="AAA", lands="19:00": (run, 1, "outbound", "STN", to, "2025-03-01T18:00:00.000", f"2025-03-01T{lands}:00.000", fare)
    back = lambda run, fare, of="AAA", leaves="20:00": (run, 1, "inbound", of, "STN", f"2025-03-01T{leaves}:00.000", "2025-03-01T23:00:00.000", fare)
    log = spark.createDataFrame(
        [
            there(1, "10"), back(1, "20.5"), there(1, "1", lands="20:00"), there(1, "5", "BBB"), back(1, "5", "BBB"),
            there(2, "1"), back(2, "1"),
            there(3, "10"), there(3, "10"), back(3, "NaN"), there(3, "9", "CCC"), back(3, "9", "CCC"), back(3, "9", "CCC", "19:00"),
            there(4, "9", "CCC"), back(4, "9", "CCC"), there(4, "NaN", "DDD"), back(4, "1", "DDD"),
        ],
        "run_id long, trip_id long, direction string, departureAirportFsCode string, arrivalAirportFsCode string,"
        "departureTime string, arrivalTime string, minFare string",
    )
    recorded = spark.createDataFrame(
        [(1, 1, at(1), at(2)), (2, 1, at(2), None), (3, 1, at(3), at(4)), (4, 1, at(3), at(4)), (5, 1, at(5), at(6))],
        "run_id long, trip_id long, started_at timestamp_ntz, finished_at timestamp_ntz",
    )
    got = {(r.run_id, r.previous_run_id, r.destination, r.previous_total, r.total, r.available) for r in offers.destination_updates(log, recorded).collect()}
    assert got == {(3, 1, "AAA", 31, None, True), (3, 1, "BBB", 10, None, False), (3, 1, "CCC", None, 18, True), (5, 4, "CCC", 18, None, False)}
