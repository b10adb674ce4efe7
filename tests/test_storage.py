import datetime as dt
import os
import tempfile
from collections import Counter
from types import SimpleNamespace

import pytest

from conftest import data_dir
from farehop import jobs
from farehop.plans import publish
from farehop.session import store_root
from farehop.sources import storage
from farehop.sources.tables import read_table
from oracle import canon


def bag(df):
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_latest_fetch_then_highest_fare_wins(spark):
    rows = [(1, "X", dt.datetime(2025, 1, 1), 10.0), (1, "X", dt.datetime(2025, 1, 2), None),
            (1, "X", dt.datetime(2025, 1, 2), 5.0), (2, "Y", dt.datetime(2025, 1, 1), None)]
    df = spark.createDataFrame(rows, "trip_id bigint, flightNumber string, fetchedAt timestamp_ntz, minFare double")
    got = {r.trip_id: r.minFare for r in publish.latest_legs(df, ["trip_id", "flightNumber"]).collect()}
    assert got == {1: 5.0, 2: None}


def test_itinerary_table_appends_loads(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "trip_id bigint, flight_id string")
    path = fresh() + "/itineraries"
    first = publish.append_itineraries(spark, df, path, dt.datetime(2025, 1, 1, 10, 0, 0))
    second = publish.append_itineraries(spark, df, path, dt.datetime(2025, 1, 1, 11, 0, 0))
    assert first.count() == 2 and second.count() == 2
    assert spark.read.parquet(path).count() == 4
    assert second.select("loaded_at").distinct().count() == 1


def test_view_is_replaced_and_expires_after_48_hours(spark):
    df = spark.createDataFrame([(1, "a")], "trip_id bigint, flight_id string")
    start = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    publish.publish_view(spark, df, "test_view", published_at=start)
    publish.publish_view(spark, df.union(df), "test_view", published_at=start)
    rows = spark.table("test_view").collect()
    assert len(rows) == 2
    expires = rows[0].expires_at
    assert expires.replace(tzinfo=None) == dt.datetime(2025, 1, 3, 0, 0, 0)


def test_shared_view_is_read_by_other_sessions_and_replaced_whole(spark):
    df = spark.createDataFrame([(1, "a")], "trip_id bigint, flight_id string")
    root = fresh() + "/shared"
    publish.publish_table(spark, df, "shared_test_view", root)
    other = spark.newSession()
    assert other.table("shared_test_view").count() == 1
    publish.publish_table(spark, df.union(df), "shared_test_view", root)
    assert other.table("shared_test_view").count() == 2


def test_a_cluster_needs_a_shared_store():
    def session(master, **settings):
        conf = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"} | settings
        return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))

    with pytest.raises(ValueError):
        store_root(session("yarn"))
    assert store_root(session("local[2]")).endswith("/spark-warehouse")
    assert store_root(session("yarn", **{"spark.farehop.store": "hdfs:///tables/"})) == "hdfs:///tables"
    assert store_root(session("yarn", **{"spark.sql.warehouse.dir": "hdfs:///warehouse"})) == "hdfs:///warehouse"


def cluster_without_warehouse(master="yarn"):
    conf = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse", "spark.checkpoint.dir": "hdfs:///checkpoints/"}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: "hdfs:///checkpoints/session")
    return SimpleNamespace(conf=conf, sparkContext=context)


@pytest.mark.parametrize("table", [
    "token_counts",
    "itineraries",
    "collected_leg_log",
    "collection_rejects",
    "fare_outlook",
    "run_leg_log",
    "leg_log_export",
    "leg_log_typed",
    "current_legs",
    "trip_quarantine",
    "shared_itineraries",
    "search_itineraries",
])
def test_a_cluster_without_a_warehouse_keeps_tables_beside_its_checkpoints(table):
    path = storage.output_path(cluster_without_warehouse(), table, "/data")
    assert path == f"hdfs:///checkpoints/farehop/store/{table}/{storage.dataset_tag('/data')}"


@pytest.mark.parametrize("job", [
    "latest_fare_quotes",
    "leg_log_ingest",
    "responses_decode",
    "round_trips_on_arrival",
])
def test_streams_of_such_a_cluster_write_beside_its_checkpoints(job):
    sink, _ = jobs._stream_paths(cluster_without_warehouse(), job, "/data")
    assert sink.startswith(f"hdfs:///checkpoints/farehop/store/streams/{job}/")


@pytest.mark.parametrize("table", [
    "itineraries",
    "collected_leg_log",
    "collection_rejects",
    "fare_outlook",
    "run_leg_log",
    "leg_log_export",
    "leg_log_typed",
    "current_legs",
    "trip_quarantine",
    "shared_itineraries",
    "search_itineraries",
])
def test_executors_of_a_local_cluster_share_its_tables(table):
    path = storage.output_path(cluster_without_warehouse("local-cluster[3,2,2048]"), table, "/data")
    assert path == f"hdfs:///checkpoints/farehop/store/{table}/{storage.dataset_tag('/data')}"


@pytest.mark.parametrize("job", [
    "latest_fare_quotes",
    "leg_log_ingest",
    "responses_decode",
    "round_trips_on_arrival",
])
def test_executors_of_a_local_cluster_share_its_streams(job):
    sink, _ = jobs._stream_paths(cluster_without_warehouse("local-cluster[3,2,2048]"), job, "/data")
    assert sink.startswith(f"hdfs:///checkpoints/farehop/store/streams/{job}/")
