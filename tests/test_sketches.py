import math

import pandas as pd
import pytest

from conftest import data_dir
from farehop import jobs
from farehop.functions import fare_number
from farehop.sources.tables import read_table


def priced_fares(spark, folder):
    log = read_table(spark, data_dir(folder), "leg_log")
    return log.select("departureAirportFsCode", "arrivalAirportFsCode",
                      fare_number("minFare").alias("fare")).dropna(subset=["fare"]).toPandas()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_quantiles_are_route_values_within_rank_error(spark, folder):
    fares = priced_fares(spark, folder)
    got = jobs.approx_fare_quantiles(spark, data_dir(folder)).toPandas()
    groups = {k: sorted(g["fare"]) for k, g in fares.groupby(["departureAirportFsCode", "arrivalAirportFsCode"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        values = groups[(r.departureAirportFsCode, r.arrivalAirportFsCode)]
        n = len(values)
        assert r.priced == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in values
            ranks = [i for i, x in enumerate(values) if x == v]
            target = q * n
            assert min(abs(i - target) for i in ranks) <= slack + 1


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_destination_counts(spark, folder):
    got = jobs.approx_destination_count(spark, data_dir(folder)).toPandas()
    log = jobs.leg_time_parts(spark, data_dir(folder)).toPandas()
    raw = read_table(spark, data_dir(folder), "leg_log").select("direction", "departureAirportFsCode",
                                                                  "arrivalAirportFsCode").toPandas()
    raw["departure"] = log["departure"].values
    out = raw[(raw.direction == "outbound") & raw.departure.notna()].copy()
    out["month"] = pd.to_datetime(out.departure).dt.to_period("M").dt.start_time.dt.date
    exact = out.groupby(["departureAirportFsCode", "month"]).agg(
        d=("arrivalAirportFsCode", "nunique"), n=("arrivalAirportFsCode", "size"))
    assert len(got) == len(exact)
    within = 0
    for r in got.itertuples():
        e = exact.loc[(r.departureAirportFsCode, r.month)]
        assert r.legs == e.n
        if e.d < 100:
            assert r.destinations == e.d
        within += abs(r.destinations - e.d) <= 0.05 * e.d
    assert within >= 0.95 * len(got)


def test_frequent_routes_against_exact_counts(spark):
    folder = "sf0.01"
    log = read_table(spark, data_dir(folder), "leg_log").select("departureAirportFsCode",
                                                                  "arrivalAirportFsCode").toPandas()
    counts = log.value_counts().to_dict()
    n = len(log)
    got = {(r.departureAirportFsCode, r.arrivalAirportFsCode): r.est_legs
           for r in jobs.frequent_routes(spark, data_dir(folder)).collect()}
    for route, c in counts.items():
        if c >= 0.01 * n:
            assert route in got
    for route, est in got.items():
        assert counts[route] >= 0.009 * n
        assert abs(est - counts[route]) <= 0.001 * n


def test_fare_estimates_beat_the_overall_mean(spark):
    from farehop.operators.fare_model import estimate_missing_fares, holdout_error
    log = read_table(spark, data_dir("sf0.1"), "leg_log")
    err = holdout_error(log).first()
    assert err.held_out > 100 and err.model_mae < err.baseline_mae
    assert err.model_mae <= err.median_mae
    est = estimate_missing_fares(log)
    assert est.filter("estimated_fare IS NULL").count() == 0
    assert est.count() == log.filter(fare_number("minFare").isNull()).count()


def test_fares_that_follow_the_route_are_learnt(spark):
    """Fares made up for this test: each route has its own, give or take 2."""
    from farehop.operators.fare_model import holdout_error
    log = spark.range(4000).selectExpr(
        "id % 500 AS trip_id", "'outbound' AS direction", "'XX' AS carrierFsCode", "string(id) AS flightNumber",
        "'STN' AS departureAirportFsCode", "concat('A', id % 7) AS arrivalAirportFsCode",
        "concat('2025-03-', lpad(id % 28 + 1, 2, '0'), 'T18:00:00.000') AS departureTime",
        "string(50 * (id % 7) + 20 + id % 5 - 2) AS minFare")
    err = holdout_error(log).first()
    assert err.prior_weight < 100 and err.model_mae < 5 < err.median_mae


def test_estimated_round_trips_keep_pairs_and_priced_totals(spark):
    base = data_dir("sf0.01")
    plain = {(r.trip_id, r.flight_id, r.inbound_flight_id): r.min_total_fare
             for r in jobs.round_trips(spark, base).collect()}
    est = jobs.estimated_round_trips(spark, base).collect()
    assert len(est) == jobs.round_trips(spark, base).count()
    for r in est:
        assert r.min_total_fare is not None and r.min_total_fare > 0
        if not r.estimated:
            assert plain[(r.trip_id, r.flight_id, r.inbound_flight_id)] == r.min_total_fare
    totals = [r.min_total_fare for r in est]
    assert totals == sorted(totals)
