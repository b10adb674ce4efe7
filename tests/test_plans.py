"""Plan-shape checks: no Python evaluation, no cartesian or nested-loop joins,
column pruning at the scan, and results that do not depend on partitioning."""

import re

import pytest

from conftest import data_dir
from farehop import jobs
from farehop.operators import pairing
from farehop.sources.tables import read_table
from test_storage import bag

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["round_trips", "round_trips_whole_log", "round_trips_strict", "collect_legs_plan",
                                  "top_trips_per_trip", "trip_summary", "carrier_share"])
def test_no_python_and_no_cartesian(spark, name):
    base = data_dir("sf0.001")
    if name == "collect_legs_plan":
        df = jobs._run(spark, base).legs
    else:
        df = getattr(jobs, name)(spark, base)
    plan = plan_of(df)
    for op in FORBIDDEN:
        assert op not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.round_trips(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        assert "serviceClasses" not in s and "referenceCode" not in s


def test_results_do_not_depend_on_partitioning_or_salting(spark):
    log = read_table(spark, data_dir("sf0.01"), "leg_log")
    base = bag(pairing.round_trips(log, pairing.ITINERARY_SUMMARY))
    spread = bag(pairing.round_trips(log.repartition(13), pairing.ITINERARY_SUMMARY, pairs_per_task=50))
    assert base == spread


def test_round_trips_are_sorted_cheapest_first(spark):
    totals = [r.min_total_fare for r in jobs.round_trips(spark, data_dir("sf0.01")).select("min_total_fare").collect()]
    assert totals == sorted(totals)
    strict = [r.min_total_fare for r in jobs.round_trips_strict(spark, data_dir("sf0.01")).collect()]
    priced = [t for t in strict if t is not None]
    assert priced == sorted(priced) and strict[: len(priced)] == priced


def test_pair_load_report_adds_up_to_the_round_trips(spark):
    from pyspark.sql import functions as F
    log = read_table(spark, data_dir("sf0.01"), "leg_log")
    load = pairing.pair_load(log, pairs_per_task=500)
    total = load.agg(F.sum("pairs")).first()[0]
    assert total == pairing.round_trips(log).count()
    assert load.filter(F.col("buckets") > 1).count() > 0
