import datetime as dt

from pyspark.sql import functions as F

from farehop.functions import (
    coordinate_text, fare_int, fare_number, fare_path, flight_id, haversine_km, inbound_path, lat_lon_label,
    lowcost_flag, outbound_path, pair_total, parse_fetch_time, parse_leg_time, parse_trip_date, time_of_day,
)


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_leg_time_parsing_is_strict(spark):
    got = one_column(spark, ["2025-06-06T17:05:09.250", "2025-6-6T17:00:00.000", "2026-02-30T17:00:00.000",
                             "", "2026-07-05 22:20", None, " 2025-06-06T17:00:00.000", "2025-06-06T24:00:00.000"],
                     "string", parse_leg_time)
    assert got == [dt.datetime(2025, 6, 6, 17, 5, 9, 250000), None, None, None, None, None, None, None]


def test_fetch_time_parsing(spark):
    got = one_column(spark, ["2026-05-29 12:27:27", "2026-05-29T12:27:27", "2026-13-01 00:00:00"], "string",
                     parse_fetch_time)
    assert got == [dt.datetime(2026, 5, 29, 12, 27, 27), None, None]


def test_trip_dates(spark):
    got = one_column(spark, ["2025-06-06", "2025-6-6", "2026-02-30", " 2025-06-06", "06/06/2025", "", None,
                             "2025-006-06", "20255-06-06", "2024-02-29"], "string", parse_trip_date)
    assert got == [dt.date(2025, 6, 6), dt.date(2025, 6, 6), None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29)]


def test_time_of_day(spark):
    got = one_column(spark, [dt.datetime(2019, 6, 14, 7, 5, 0), None], "timestamp_ntz", time_of_day)
    assert got == ["07:05:00", None]


def test_fares_round_half_away_from_zero(spark):
    assert one_column(spark, ["12.5", "NaN", "", "abc", "80", None], "string", fare_number) == [
        12.5, None, None, None, 80.0, None]
    assert one_column(spark, [12.5, 12.49, -12.5, 10.5, None], "double", fare_int) == [13, 12, -13, 11, None]
    df = spark.createDataFrame([(13, 11), (13, None), (None, None)], "a bigint, b bigint")
    assert [r[0] for r in df.select(pair_total("a", "b")).collect()] == [24, 0, 0]


def test_coordinate_text(spark):
    got = one_column(spark, [0.0005, 51.5, 3.0, -0.25, 1.23456789, -179.5, 0.0, None], "double", coordinate_text)
    assert got == ["0.0005", "51.5", "3", "-0.25", "1.234568", "-179.5", "0", None]


def test_labels_are_null_when_a_part_is_null(spark):
    df = spark.createDataFrame(
        [("U2", "3009", dt.date(2019, 6, 14), 51.5, -0.25, "London"), (None, "1", dt.date(2019, 6, 14), 1.0, 2.0, None)],
        "c string, n string, d date, lat double, lon double, city string")
    rows = df.select(flight_id("c", "n", "d"), lat_lon_label("lat", "lon", "city")).collect()
    assert rows[0][0] == "U23009 2019-06-14" and rows[0][1] == "51.5,-0.25 (London)"
    assert rows[1][0] is None and rows[1][1] is None


def test_lowcost_flag_exact_lower_case_match(spark):
    got = one_column(spark, ["RYANAIR", "Ryanair Sun", "Ryanair ", None, "Wizz Air UK", "easyJet"], "string",
                     lowcost_flag)
    assert got == ["Y", "N", "N", "N", "Y", "Y"]


def test_request_paths_are_not_zero_padded(spark):
    df = spark.createDataFrame([("STN", "AAA", dt.date(2025, 6, 6), 7)], "h string, d string, day date, hour int")
    row = df.select(outbound_path("h", "day", "hour"), inbound_path("d", "h", "day"),
                    fare_path("h", "d", "day")).first()
    assert row[0] == "/v1/json/from/STN/departing/2025/6/6/7"
    assert row[1] == "/v1/json/from/AAA/to/STN/departing/2025/6/6"
    assert row[2] == "/apiservices/browsequotes/v1.0/UK/GBP/en-UK/STN-sky/AAA-sky/2025-06-06"


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (51.5, -0.1, 51.5, -0.1)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert abs(got[0] - 111.195) < 0.01 and got[1] == 0.0


def test_wall_clock_texts_ignore_the_session_zone(spark):
    from farehop.functions import wall_clock_text
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 01:30 on the last Sunday of March does not exist in London.
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        df = spark.createDataFrame([(dt.datetime(2025, 3, 30, 1, 30, 5, 123000),)], "t timestamp_ntz")
        row = df.select(time_of_day("t"), wall_clock_text("t"), wall_clock_text("t", millis=False)).first()
        assert tuple(row) == ("01:30:05", "2025-03-30T01:30:05.123", "2025-03-30 01:30:05")
        parsed = spark.createDataFrame([("2025-03-30T01:30:05.123",)], "s string").select(parse_leg_time("s")).first()[0]
        assert parsed == dt.datetime(2025, 3, 30, 1, 30, 5, 123000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_command_line_lists_every_job():
    from farehop.__main__ import available_jobs
    names = available_jobs()
    assert {"round_trips", "collect_legs", "leg_log_stream_ingest", "estimated_round_trips"} <= set(names)
    assert "leg_log" in names and "_run" not in names


def test_type_suffixes_and_trailing_newlines_are_no_values(spark):
    assert one_column(spark, ["12f", "12d", "1e2", "-3.5", "Infinity", " 7 "], "string", fare_number) == [None, None, 100.0, -3.5, None, 7.0]
    assert one_column(spark, ["2025-06-06T17:05:09.250\n"], "string", parse_leg_time) == [None]
    assert one_column(spark, ["2025-06-06\n"], "string", parse_trip_date) == [None]
