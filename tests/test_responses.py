"""Edge cases of landed responses, built row by row. Bodies are made up for
the tests in the layouts the schedule and fare APIs use."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from farehop.plans.collect import collect

FETCH = dt.datetime(2019, 6, 1, 12, 0, 0)
OUT = "/v1/json/from/STN/departing/2019/6/14/"


def leg(a, b, dep, carrier="FR", number="1"):
    return {"carrierFsCode": carrier, "flightNumber": number, "departureAirportFsCode": a,
            "arrivalAirportFsCode": b, "stops": 0, "departureTime": dep, "arrivalTime": dep[:11] + "23:00:00.000",
            "isCodeshare": False, "isWetlease": False, "serviceType": "J", "serviceClasses": ["Y"],
            "trafficRestrictions": [], "codeshares": [], "referenceCode": "1-2--"}


def airport(fs, name):
    return {"fs": fs, "iata": fs, "icao": "Z" + fs, "name": name, "city": name, "countryCode": "XX",
            "countryName": "Land", "latitude": 1.0, "longitude": 2.0, "elevationFeet": 3}


AIRLINES = [{"fs": "FR", "iata": "FR", "icao": "RYR", "name": "Ryanair", "active": True}]


def schedule(legs, airports, airlines=AIRLINES, flights=True):
    body = {"request": {}, "appendix": {"airports": airports, "airlines": airlines}}
    if flights:
        body["scheduledFlights"] = legs
    return json.dumps(body)


def frames(spark, schedule_rows, fare_rows, homes=("STN",)):
    trips = spark.createDataFrame([(1, "2019-06-14", "2019-06-16", list(homes), FETCH)],
                                  "trip_id bigint, outbound_date string, inbound_date string, homes array<string>, "
                                  "requested_at timestamp_ntz")
    ddl = "response_id bigint, trip_id bigint, request_path string, fetched_at timestamp_ntz, status_code int, body string"
    sched = spark.createDataFrame(schedule_rows, ddl)
    fares = spark.createDataFrame(fare_rows or [(0, 0, "none", FETCH, 200, None)], ddl)
    return trips, sched, fares


def fare(path_from, path_to, day, body, rid, fetched=FETCH):
    return (rid, 1, f"/apiservices/browsequotes/v1.0/UK/GBP/en-UK/{path_from}-sky/{path_to}-sky/{day}", fetched, 200, body)


BASE_AIRPORTS = [airport("STN", "Stansted"), airport("AAA", "Alpha")]


def test_scan_outcomes_and_rejects(spark):
    rows = [
        (1, 1, OUT + "17", FETCH, 200, schedule([leg("STN", "AAA", "2019-06-14T17:30:00.000")], BASE_AIRPORTS)),
        (2, 1, OUT + "18", FETCH, 500, None),
        (3, 1, OUT + "19", FETCH, 200, "<html>timeout</html>"),
        (4, 1, OUT + "20", FETCH, 200, schedule([], [airport("BBB", "Beta")], flights=False)),
        (5, 1, OUT + "21", FETCH, 200, schedule([], [])),
        (6, 1, OUT + "22", FETCH, 200, '{"scheduledFlights":[{"carrierFsCode":"FR",'),
    ]
    run = collect(*frames(spark, rows, []), homes=("STN",))
    assert run.outbound_legs.count() == 1
    reasons = {r.request_path.rsplit("/", 1)[1]: r.reason for r in run.rejects.filter("kind = 'outbound'").collect()}
    assert reasons["18"] == "not_json" and reasons["19"] == "not_json" and reasons["22"] == "not_json"
    assert reasons["20"] == "no_flights"
    assert "17" not in reasons and "21" not in reasons
    assert reasons["6"] == "missing"
    # The appendix of a body without flights is still absorbed.
    assert {r.fs for r in run.airports.collect()} == {"STN", "AAA", "BBB"}


def test_odd_elements_leave_the_other_legs(spark):
    """Arrays holding numbers, texts and nulls, as a faulty API might send."""
    one, two = leg("STN", "AAA", "2019-06-14T17:30:00.000", number="1"), leg("STN", "AAA", "2019-06-14T18:30:00.000", number="2")
    airports = [7, *BASE_AIRPORTS, "x", None]
    rows = [
        (n, 1, f"{OUT}{n}", FETCH, 200, schedule(legs, airports))
        for n, legs in {17: [1, one, "text", two], 18: [None, one], 19: [one, [two], True], 20: [3], 21: "none"}.items()
    ]
    fares = [fare("STN", "AAA", "2019-06-14", json.dumps({"Quotes": [5, {"QuoteId": 1, "MinPrice": 9.0}]}), 30)]
    run = collect(*frames(spark, rows, fares))
    assert sorted((r.hour, r.flightNumber) for r in run.outbound_legs.collect()) == [(17, "1"), (17, "2"), (18, "1"), (19, "1")]
    reasons = {r.request_path.rsplit("/", 1)[1]: r.reason for r in run.rejects.filter("kind = 'outbound' and reason <> 'missing'").collect()}
    assert reasons == {"21": "no_flights"}
    assert {r.fs for r in run.airports.collect()} == {"STN", "AAA"}
    assert [r.outcome for r in run.priced.collect()] == ["no_min_price"]


def test_landed_response_is_the_latest_fetch(spark):
    later = FETCH + dt.timedelta(days=2)
    rows = [
        (1, 1, OUT + "17", FETCH, 200, schedule([leg("STN", "AAA", "2019-06-14T17:30:00.000", number="1")], BASE_AIRPORTS)),
        (2, 1, OUT + "17", later, 200, schedule([leg("STN", "AAA", "2019-06-14T17:30:00.000", number="2")], BASE_AIRPORTS)),
        (3, 1, OUT + "17", later, 200, schedule([leg("STN", "AAA", "2019-06-14T17:30:00.000", number="3")], BASE_AIRPORTS)),
    ]
    run = collect(*frames(spark, rows, []))
    assert [r.flightNumber for r in run.outbound_legs.collect()] == ["3"]


def test_first_quote_not_lowest(spark):
    rows = [(1, 1, OUT + "17", FETCH, 200, schedule([leg("STN", "AAA", "2019-06-14T17:30:00.000", number="1"),
                                                     leg("STN", "BBB", "2019-06-14T17:40:00.000", number="2"),
                                                     leg("STN", "CCC", "2019-06-14T17:50:00.000", number="3"),
                                                     leg("STN", "DDD", "2019-06-14T17:55:00.000", number="4")],
                                                    BASE_AIRPORTS + [airport("BBB", "B"), airport("CCC", "C"),
                                                                     airport("DDD", "D")]))]
    fares = [
        fare("STN", "AAA", "2019-06-14", json.dumps({"Quotes": [{"QuoteId": 1, "MinPrice": 80.0},
                                                                {"QuoteId": 2, "MinPrice": 20.0}]}), 11),
        fare("STN", "BBB", "2019-06-14", json.dumps({"Quotes": []}), 12),
        fare("STN", "CCC", "2019-06-14", json.dumps({"Quotes": [{"QuoteId": 1}, {"QuoteId": 2, "MinPrice": 5.0}]}), 13),
        fare("STN", "DDD", "2019-06-14", json.dumps({"ValidationErrors": [{"Message": "bad"}]}), 14),
    ]
    run = collect(*frames(spark, rows, fares))
    priced = {r.to_code: (r.min_fare, r.outcome) for r in run.priced.collect()}
    assert priced == {"AAA": (80.0, "priced"), "BBB": (None, "no_quotes"), "CCC": (None, "no_min_price"),
                      "DDD": (None, "no_quotes")}
    fares_by_dest = {r.arrivalAirportFsCode: r.minFare for r in run.legs.collect()}
    assert fares_by_dest == {"AAA": 80.0, "BBB": None, "CCC": None, "DDD": None}
    fare_rejects = {r.request_path.split("/")[-2]: r.reason for r in run.rejects.filter("kind = 'fare'").collect()}
    assert fare_rejects == {"CCC-sky": "no_min_price"}


def test_first_dimension_record_wins_whole(spark):
    first = dict(airport("AAA", "Alpha"), city=None)
    rows = [
        (1, 1, OUT + "17", FETCH, 200, schedule([leg("STN", "AAA", "2019-06-14T17:30:00.000")],
                                                [airport("STN", "Stansted"), first])),
        (2, 1, OUT + "18", FETCH, 200, schedule([], [airport("AAA", "ALPHA ")])),
    ]
    run = collect(*frames(spark, rows, []))
    dim = {r.fs: r for r in run.airports.collect()}
    assert dim["AAA"].name == "Alpha" and dim["AAA"].city is None


def test_unknown_airport_drops_the_trip_or_fails(spark):
    rows = [(1, 1, OUT + "17", FETCH, 200, schedule([leg("STN", "AAA", "2019-06-14T17:30:00.000"),
                                                     leg("STN", "ZZZ", "2019-06-14T17:40:00.000")], BASE_AIRPORTS))]
    inputs = frames(spark, rows, [])
    assert collect(*inputs).legs.count() == 0
    assert collect(*inputs, on_missing="null").legs.filter(F.col("arrival_fs").isNull()).count() == 1
    with pytest.raises(Exception):
        collect(*inputs, on_missing="error").legs.collect()


def test_return_grid_follows_destinations(spark):
    rows = [
        (1, 1, OUT + "17", FETCH, 200, schedule([leg("STN", "AAA", "2019-06-14T17:30:00.000"),
                                                 leg("STN", "AAA", "2019-06-14T17:45:00.000", number="2")],
                                                BASE_AIRPORTS)),
        (2, 1, "/v1/json/from/AAA/to/STN/departing/2019/6/16", FETCH, 200,
         schedule([leg("AAA", "STN", "2019-06-16T19:00:00.000", number="9")], BASE_AIRPORTS)),
        (3, 1, "/v1/json/from/QQQ/to/STN/departing/2019/6/16", FETCH, 200,
         schedule([leg("QQQ", "STN", "2019-06-16T19:00:00.000", number="8")], BASE_AIRPORTS)),
    ]
    run = collect(*frames(spark, rows, []))
    assert [(r.destination, r.leg_count) for r in run.destinations.collect()] == [("AAA", 2)]
    assert [r.request_path for r in run.inbound_requests.collect()] == ["/v1/json/from/AAA/to/STN/departing/2019/6/16"]
    assert [r.flightNumber for r in run.inbound_legs.collect()] == ["9"]
    assert sorted(r.direction for r in run.legs.collect()) == ["inbound", "outbound", "outbound"]


@pytest.mark.parametrize("change, legs, reason", [
    (lambda b: b.replace('"stops": 0', '"stops": "0"', 1), 2, None),
    (lambda b: b.replace('"elevationFeet": 3', '"elevationFeet": 12.5'), 2, None),
    (lambda b: "\n\t" + b, 2, None),
    (lambda b: b + " <html>", 0, "not_json"),
    (lambda b: b + b, 0, "not_json"),
    (lambda b: f"[{b}]", 0, "not_json"),
    (lambda b: '{"scheduledFlights": "none"}', 0, "no_flights"),
    (lambda b: "null", 0, "not_json"),
])
def test_one_odd_field_leaves_the_rest_of_a_response(spark, change, legs, reason):
    times = [leg("STN", "AAA", f"2019-06-14T17:{m}:00.000") for m in (10, 20)]
    rows = [(1, 1, OUT + "17", FETCH, 200, change(schedule(times, BASE_AIRPORTS)))]
    run = collect(*frames(spark, rows, None))
    assert run.outbound_legs.count() == legs
    assert run.airports.count() == legs
    found = run.rejects.filter(F.col("request_path") == OUT + "17").collect()
    assert [r.reason for r in found] == ([reason] if reason else [])


def test_a_text_quote_id_leaves_the_price(spark):
    rows = [(1, 1, OUT + "17", FETCH, 200, schedule([leg("STN", "AAA", "2019-06-14T17:30:00.000")], BASE_AIRPORTS))]
    quote = json.dumps({"Quotes": [{"QuoteId": "x1", "MinPrice": 30.0, "Direct": True}]})
    run = collect(*frames(spark, rows, [fare("STN", "AAA", "2019-06-14", quote, 1)]))
    assert [(r.min_fare, r.outcome) for r in run.priced.collect()] == [(30.0, "priced")]
