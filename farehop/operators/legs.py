"""Normalising legs from either the raw log (texts) or a typed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farehop.functions import fare_number, parse_fetch_time, parse_leg_time

ROW_ID = "_row_id"


def typed_legs(legs: DataFrame) -> DataFrame:
    """Legs with departureTime and arrivalTime as timestamp_ntz (texts are
    parsed, unparsable ones NULL) and minFare as a double ('NaN' NULL)."""
    types = dict(legs.dtypes)
    out = legs
    for c in ("departureTime", "arrivalTime"):
        if c in types and types[c] == "string":
            out = out.withColumn(c, parse_leg_time(c))
    if types.get("fetchedAt") == "string":
        out = out.withColumn("fetchedAt", parse_fetch_time("fetchedAt"))
    if "minFare" in types:
        if types["minFare"] == "string":
            out = out.withColumn("minFare", fare_number("minFare"))
        else:
            out = out.withColumn("minFare", F.nanvl(F.col("minFare").cast("double"), F.lit(None).cast("double")))
    return out


def ensure_columns(df: DataFrame, columns: dict) -> DataFrame:
    """Adds missing columns as typed NULLs, so operators accept legs that do
    not carry every attribute."""
    out = df
    for name, dtype in columns.items():
        if name not in df.columns:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    return out


def row_tag(df: DataFrame, columns: Sequence[str]) -> F.Column:
    """A deterministic 64-bit tag per row, used to spread hot keys over
    salt buckets and to break sort ties. It hashes the row's source identity
    when the scan provides one (so identical copies still differ), else the
    given columns, which the caller reads anyway; hashing only those keeps
    column pruning intact. Recomputing a lost task assigns every row the same
    tag again."""
    if ROW_ID in df.columns:
        return F.xxhash64(F.col(ROW_ID))
    return F.xxhash64(*[F.col(c) for c in columns if c in df.columns])


def with_source_row_id(df: DataFrame) -> DataFrame:
    """Adds ``_row_id`` from the file path and row position of a Parquet scan,
    so identical copies of a row still get distinct tags."""
    return df.withColumn(ROW_ID, F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


LEG_ATTRIBUTES = {
    "departure_name": T.StringType(), "departure_city": T.StringType(),
    "departure_countryName": T.StringType(), "departure_latitude": T.DoubleType(),
    "departure_longitude": T.DoubleType(), "arrival_name": T.StringType(),
    "arrival_city": T.StringType(), "arrival_countryName": T.StringType(),
    "arrival_latitude": T.DoubleType(), "arrival_longitude": T.DoubleType(),
    "carrier_name": T.StringType(), "minFare": T.DoubleType(), "direction": T.StringType(),
}


LEG_IDENTITY = ["trip_id", "direction", "carrierFsCode", "flightNumber", "departureAirportFsCode",
                "arrivalAirportFsCode", "departureTime"]


def latest_legs(typed: DataFrame, identity: Sequence[str] = LEG_IDENTITY) -> DataFrame:
    """Each leg once: the row with the greatest fetchedAt, then the greatest
    minFare (NULL lowest), then the greatest remaining columns, so the winner
    never depends on input order or batching. A grouped ``max`` of the row
    as a struct is associative and pre-aggregates map-side."""
    identity = list(identity)
    rest = [c for c in typed.columns if c not in identity and c not in ("fetchedAt", "minFare")]
    order = ["fetchedAt", "minFare"] + rest
    return (
        typed.groupBy(*identity)
        .agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_w"))
        .select(*identity, *[F.col("_w." + c).alias(c) for c in order])
        .select(*typed.columns)
    )
