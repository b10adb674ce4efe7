"""Jobs without a SQL statement of their result, checked against independent
brute-force versions or exact round trips."""

from collections import Counter

import pandas as pd
import pytest

from conftest import data_dir
from farehop import jobs
from farehop.sources.tables import read_table
from test_round_trips_golden import brute_force

IDENTITY = ["trip_id", "direction", "carrierFsCode", "flightNumber", "departureAirportFsCode",
            "arrivalAirportFsCode", "departureTime"]


class Row:
    def __init__(self, **kw):
        self.__dict__.update(kw)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_round_trips_latest_against_pandas(spark, folder):
    base = data_dir(folder)
    log = read_table(spark, base, "leg_log").toPandas()
    log["_fetch"] = pd.to_datetime(log["fetchedAt"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    log["_fare"] = pd.to_numeric(log["minFare"], errors="coerce")
    ordered = log.sort_values(["_fetch", "_fare"], na_position="first")
    latest = ordered.groupby(IDENTITY, dropna=False).tail(1)
    latest = latest[latest["departureTime"].str.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}", na=False)]
    rows = [Row(**r) for r in latest[IDENTITY + ["minFare"]].to_dict("records")]
    want = brute_force(rows)
    got = Counter((r.flight_id, r.inbound_flight_id, r.min_total_fare)
                  for r in jobs.round_trips_latest(spark, base).collect())
    assert got == want


def test_weekend_search_pairs_the_collected_legs(spark):
    base = data_dir("sf0.001")
    legs = jobs.collect_legs(spark, base).collect()
    rows = [Row(trip_id=r.trip_id, carrierFsCode=r.carrierFsCode, flightNumber=r.flightNumber,
                departureAirportFsCode=r.departureAirportFsCode, arrivalAirportFsCode=r.arrivalAirportFsCode,
                departureTime=r.departureTime.strftime("%Y-%m-%dT%H:%M:%S.000"), direction=r.direction,
                minFare="NaN" if r.minFare is None else str(r.minFare)) for r in legs]
    got = Counter((r.flight_id, r.inbound_flight_id, r.min_total_fare)
                  for r in jobs.weekend_search(spark, base).collect())
    assert got == brute_force(rows)
    totals = [r.min_total_fare for r in jobs.weekend_search(spark, base).collect()]
    assert totals == sorted(totals)
