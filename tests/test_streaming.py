"""Streaming jobs end equal to their batch counterparts, whatever the batch
boundaries, across a stop and restart from the same checkpoint."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from farehop import jobs
from farehop.operators import pairing
from farehop.sources.responses import decode_fare, landed
from farehop.sources.tables import read_table
from farehop.streaming import jobs as streams
from test_storage import bag

FOLDER = "sf0.01"


def split_files(table_name, order_by, parts=4):
    """The table as ``parts`` files in arrival order, in a new folder; the
    first two are placed now, the rest returned for later."""
    table = pq.read_table(os.path.join(data_dir(FOLDER), f"{table_name}.parquet")).sort_by(order_by)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(folder, "source")
    os.makedirs(src)
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]

    def place(i):
        pq.write_table(chunks[i], os.path.join(src, f"part-{i:03d}.parquet"))

    place(0)
    place(1)
    return folder, src, lambda: [place(i) for i in range(2, parts)]


def test_round_trips_refresh_on_arrival(spark):
    folder, src, rest = split_files("leg_log", [("fetchedAt", "ascending")])
    args = (spark, src, folder + "/sink", folder + "/ck", jobs.SEARCH_COLUMNS)
    streams.round_trips_on_arrival(*args, max_files=1)
    rest()
    got = streams.round_trips_on_arrival(*args, max_files=1)
    want = pairing.round_trips(read_table(spark, data_dir(FOLDER), "leg_log"), jobs.SEARCH_COLUMNS)
    assert bag(got) == bag(want)


@pytest.mark.parametrize("arrival", ["ascending", "descending"])
def test_first_quotes_survive_restart_and_late_fetches(spark, arrival):
    folder, src, rest = split_files("fare_responses", [("fetched_at", arrival)])
    args = (spark, src, folder + "/sink", folder + "/ck")
    streams.first_quote_stream(*args, max_files=1)
    rest()
    got = streams.first_quote_stream(*args, max_files=1)
    fares = read_table(spark, data_dir(FOLDER), "fare_responses")
    want = decode_fare(landed(fares)).selectExpr("trip_id", "request_path", "first_price AS min_fare", "fetched_at")
    assert bag(got.select("trip_id", "request_path", "min_fare", "fetched_at")) == bag(want)
    # No operator of the stream keeps state between batches.
    assert not os.path.exists(folder + "/ck/state")


@pytest.mark.parametrize("parts", [4])
def test_decoded_responses_equal_the_batch_scans(spark, parts):
    folder, src, rest = split_files("schedule_responses", [("fetched_at", "ascending")], parts)
    trips = read_table(spark, data_dir(FOLDER), "trips")
    args = (spark, src, trips, folder + "/sink", folder + "/ck")
    streams.decode_responses_stream(*args, max_files=1)
    rest()
    got = streams.decode_responses_stream(*args, max_files=1)
    run = jobs._run(spark, data_dir(FOLDER))
    cols = ["trip_id", "response_id", "direction", "carrierFsCode", "flightNumber", "departureAirportFsCode",
            "arrivalAirportFsCode", "departureTime"]
    from pyspark.sql import functions as F
    want = (run.outbound_legs.withColumn("direction", F.lit("outbound")).select(*cols)
            .unionByName(run.inbound_legs.withColumn("direction", F.lit("inbound")).select(*cols)))
    assert bag(got.select(*cols)) == bag(want)


def test_batch_failing_mid_write_is_redone_once(spark):
    from pyspark.sql import functions as F
    folder, src, rest = split_files("leg_log", [("fetchedAt", "ascending")])
    rest()
    calls = {"n": 0}

    def compute(legs):
        calls["n"] += 1
        rows = pairing.pair_legs(legs).select(*jobs.SEARCH_COLUMNS)
        if calls["n"] == 2:
            # The second batch's first attempt dies while writing its rows,
            # after its raw rows and touched keys were already written.
            return rows.withColumn("trip_id", F.raise_error(F.lit("executor lost")).cast("bigint"))
        return rows

    args = (spark, src, folder + "/sink", folder + "/ck", compute, 1)
    with pytest.raises(Exception):
        streams._per_trip_refresh(*args)
    got = streams._per_trip_refresh(*args)
    want = pairing.round_trips(read_table(spark, data_dir(FOLDER), "leg_log"), jobs.SEARCH_COLUMNS)
    assert bag(got) == bag(want)
