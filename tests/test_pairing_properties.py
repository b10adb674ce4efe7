"""The pairing equals a brute-force nested loop on random small logs, for any
salting, and its per-day counts equal the counts of the explicit pairs."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farehop.operators import pairing
from test_round_trips_golden import brute_force

AIRPORTS = ["STN", "LTN", "AAA", "BBB"]

leg = st.tuples(
    st.sampled_from([1, 2]),
    st.sampled_from(["FR", "U2"]),
    st.integers(1, 6).map(str),
    st.sampled_from(AIRPORTS),
    st.sampled_from(AIRPORTS),
    st.tuples(st.sampled_from(["2019-06-14", "2019-07-14", "2019-06-16"]), st.integers(14, 23)),
    st.one_of(st.just("NaN"), st.integers(1, 60).map(lambda v: f"{v}.5")),
    st.sampled_from(["outbound", "inbound"]),
)


def frame(spark, rows):
    data = [(t, c, n, a, b, f"{d}T{h:02d}:00:00.000", fare, direction)
            for t, c, n, a, b, (d, h), fare, direction in rows]
    df = spark.createDataFrame(data, "trip_id bigint, carrierFsCode string, flightNumber string, "
                               "departureAirportFsCode string, arrivalAirportFsCode string, departureTime string, "
                               "minFare string, direction string")
    return df.withColumn("arrivalTime", df.departureTime).withColumn("carrier_name", df.carrierFsCode)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(leg, min_size=1, max_size=40), salt=st.sampled_from([1, 3, 2_000_000]))
def test_pairing_matches_brute_force(spark, rows, salt):
    df = frame(spark, rows)
    out = pairing.round_trips(df, pairs_per_task=salt).collect()
    got = Counter((r.flight_id, r.inbound_flight_id, r.min_total_fare) for r in out)
    assert got == brute_force(df.collect())
    per_o = Counter((r.trip_id, r.departureDate.day, r.departureAirportFsCode, r.arrivalAirportFsCode) for r in out)
    per_i = Counter((r.trip_id, r.inbound_departureDate.day, r.inbound_departureAirportFsCode,
                     r.inbound_arrivalAirportFsCode) for r in out)
    for r in out:
        assert r.outbound_flights_per_day == per_o[(r.trip_id, r.departureDate.day, r.departureAirportFsCode,
                                                    r.arrivalAirportFsCode)]
        assert r.inbound_flights_per_day == per_i[(r.trip_id, r.inbound_departureDate.day,
                                                   r.inbound_departureAirportFsCode, r.inbound_arrivalAirportFsCode)]


def windowed_brute_force(rows, days):
    """Whole-log pairs whose return leaves within ``days`` of the outbound date."""
    import datetime as dt

    def hour(t):
        return int(t[11:13])

    def day(t):
        return dt.date.fromisoformat(t[:10])
    out = [r for r in rows if r.direction == "outbound" and 17 <= hour(r.departureTime) <= 21]
    ret = [r for r in rows if 16 <= hour(r.departureTime) <= 22]
    got = Counter()
    for o in out:
        for i in ret:
            if o.arrivalAirportFsCode == i.departureAirportFsCode and \
                    0 <= (day(i.departureTime) - day(o.departureTime)).days <= days:
                fo = None if o.minFare == "NaN" else int(float(o.minFare) + 0.5)
                fi = None if i.minFare == "NaN" else int(float(i.minFare) + 0.5)
                got[(o.carrierFsCode + o.flightNumber + " " + o.departureTime[:10],
                     i.carrierFsCode + i.flightNumber + " " + i.departureTime[:10],
                     0 if fo is None or fi is None else fo + fi)] += 1
    return got


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(leg, min_size=1, max_size=40), salt=st.sampled_from([1, 2_000_000]),
       days=st.sampled_from([0, 2, 31]))
def test_windowed_whole_log_pairing_matches_brute_force(spark, rows, salt, days):
    df = frame(spark, rows)
    out = pairing.round_trips(df, per_trip=False, return_within_days=days, pairs_per_task=salt).collect()
    got = Counter((r.flight_id, r.inbound_flight_id, r.min_total_fare) for r in out)
    assert got == windowed_brute_force(df.collect(), days)
    per_o = Counter((r.departureDate.day, r.departureAirportFsCode, r.arrivalAirportFsCode) for r in out)
    for r in out:
        assert r.outbound_flights_per_day == per_o[(r.departureDate.day, r.departureAirportFsCode,
                                                    r.arrivalAirportFsCode)]
