"""Landed API responses: choosing one fetch per request and decoding bodies.

The APIs are not called. Their responses were stored as rows
``(response_id, trip_id, request_path, fetched_at, status_code, body)``, and a
request is answered by joining the request table to these rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farehop.schemas import AIRLINE, AIRPORT, FARE_BODY, JSON_OPTIONS, LEG, QUOTE, SCHEDULE_BODY

RESPONSE_COLUMNS = ["response_id", "trip_id", "request_path", "fetched_at", "status_code", "body"]


def landed(responses: DataFrame, keys=("trip_id", "request_path")) -> DataFrame:
    """One row per request key: the latest fetch, ties to the higher
    response_id, with fetch_count, the number of fetches of that key.

    The grouped ``max_by`` over a (fetched_at, response_id) struct aggregates
    partially in each task, so a request fetched many times never gathers its
    fetches into one task.
    """
    keys = list(keys)
    order = F.struct("fetched_at", "response_id")
    record = F.struct("response_id", "fetched_at", "status_code", "body")
    return (
        responses.groupBy(*keys)
        .agg(F.max_by(record, order).alias("r"), F.count(F.lit(1)).alias("fetch_count"))
        .select(*keys, "r.response_id", "r.fetched_at", "r.status_code", "r.body", "fetch_count")
    )


def landed_by_kind(schedule: DataFrame, fares: DataFrame) -> DataFrame:
    """Landed responses of both APIs, tagged kind 'schedule' or 'fare'."""
    both = (
        schedule.select(*RESPONSE_COLUMNS).withColumn("kind", F.lit("schedule"))
        .unionByName(fares.select(*RESPONSE_COLUMNS).withColumn("kind", F.lit("fare")))
    )
    return landed(both, ("kind", "trip_id", "request_path")).select(
        "kind", "trip_id", "request_path", "response_id", "fetched_at", "status_code", "body", "fetch_count"
    )


def _with_object(df: DataFrame, body: str, schema: T.StructType, name: str) -> DataFrame:
    """Adds the body's JSON object as ``name``; NULL when the body is
    anything but one JSON object.

    A field of another type than declared is NULL by itself and leaves the
    others as they are. The body is decoded as the element of an array, so that
    text after the object makes it invalid.
    """
    wrapped = T.StructType([T.StructField("body", T.ArrayType(schema))])
    text = F.concat(F.lit('{"body":['), F.col(body), F.lit("]}"))
    return (
        df.withColumn("_objects", F.from_json(text, wrapped, JSON_OPTIONS)["body"])
        .withColumn(name, F.when(F.size("_objects") == 1, F.get("_objects", 0)))
        .drop("_objects")
    )


def _array(decoded: Column, body: str, path: str, schema: T.StructType, only_objects: bool = True) -> Column:
    """The array decoded from a body; NULL when the body has none at ``path``.

    A single number or text among the objects makes the decoder give up the
    whole array. Such arrays are read again, element by element. Elements other
    than objects are left out, or kept with NULL fields.
    """
    elements = F.try_variant_get(F.try_parse_json(F.col(body)), path, "array<variant>")
    if only_objects:
        decoded = F.array_compact(decoded)
        elements = F.filter(elements, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    return F.coalesce(decoded, F.transform(elements, lambda e: F.from_json(F.to_json(e), schema, JSON_OPTIONS)))


def decode_schedule(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``sched`` (the decoded body) and the flags ``is_object`` and
    ``has_flights`` (an object holding a scheduledFlights array).

    Legs and appendix records are JSON objects; whatever else their arrays hold
    is skipped."""
    sched = F.struct(
        _array(F.col("sched.scheduledFlights"), body, "$.scheduledFlights", LEG).alias("scheduledFlights"),
        F.struct(
            _array(F.col("sched.appendix.airports"), body, "$.appendix.airports", AIRPORT).alias("airports"),
            _array(F.col("sched.appendix.airlines"), body, "$.appendix.airlines", AIRLINE).alias("airlines"),
        ).alias("appendix"),
    )
    return (
        _with_object(df, body, SCHEDULE_BODY, "sched")
        .withColumn("sched", F.when(F.col("sched").isNotNull(), sched))
        .withColumn("is_object", F.col("sched").isNotNull())
        .withColumn("has_flights", F.col("sched.scheduledFlights").isNotNull())
    )


def decode_fare(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``quotes`` (the Quotes array or NULL), ``is_object`` and the first
    quote's price ``first_price`` with its ``outcome``:
    'priced', 'no_quotes', 'no_min_price' or 'failed'."""
    first = F.get(F.col("quotes"), 0)
    return (
        _with_object(df, body, FARE_BODY, "fare_body")
        .withColumn("is_object", F.col("fare_body").isNotNull())
        .withColumn("quotes", F.when(F.col("is_object"), _array(F.col("fare_body.Quotes"), body, "$.Quotes", QUOTE, only_objects=False)))
        .withColumn(
            "outcome",
            F.when(~F.col("is_object"), F.lit("failed"))
            .when(F.col("quotes").isNull() | (F.size("quotes") == 0), F.lit("no_quotes"))
            .when(first["MinPrice"].isNull(), F.lit("no_min_price"))
            .otherwise(F.lit("priced")),
        )
        .withColumn("first_price", F.when(F.col("outcome") == "priced", first["MinPrice"]))
        .drop("fare_body")
    )
