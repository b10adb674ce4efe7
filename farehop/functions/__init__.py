"""Column-level building blocks: parsing, labels, fares, paths and distances.

Each function maps Columns to a Column with built-in Spark expressions only,
so they stay inside whole-stage code generation.
"""

from farehop.functions.fares import fare_int, fare_number, pair_total
from farehop.functions.labels import coordinate_text, flight_id, lat_lon_label, lowcost_flag
from farehop.functions.paths import fare_path, inbound_path, outbound_path
from farehop.functions.times import (
    parse_fetch_time,
    parse_leg_time,
    parse_trip_date,
    time_of_day,
    wall_clock_text,
)
from farehop.functions.geo import haversine_km

__all__ = [
    "coordinate_text",
    "fare_int",
    "fare_number",
    "fare_path",
    "flight_id",
    "haversine_km",
    "inbound_path",
    "lat_lon_label",
    "lowcost_flag",
    "outbound_path",
    "pair_total",
    "parse_fetch_time",
    "parse_leg_time",
    "parse_trip_date",
    "time_of_day",
    "wall_clock_text",
]
