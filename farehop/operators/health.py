"""Collection quality: rejected requests, per-trip health and late fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.functions import parse_trip_date


def schedule_rejects(answered: DataFrame, kind: str) -> DataFrame:
    """Schedule requests whose response could not be used: 'missing' (no
    landed response), 'not_json' (NULL or not a JSON object), 'no_flights'
    (an object without a scheduledFlights array). An empty array is fine."""
    reason = (
        F.when(F.col("response_id").isNull(), F.lit("missing"))
        .when(~F.col("is_object"), F.lit("not_json"))
        .when(~F.col("has_flights"), F.lit("no_flights"))
    )
    return answered.select("trip_id", F.lit(kind).alias("kind"), "request_path", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


def fare_rejects(priced: DataFrame) -> DataFrame:
    """Fare requests that failed: 'missing', 'not_json' or 'no_min_price';
    absent or empty Quotes is not a failure."""
    reason = (
        F.when(F.col("outcome") == "missing", F.lit("missing"))
        .when(F.col("outcome") == "failed", F.lit("not_json"))
        .when(F.col("outcome") == "no_min_price", F.lit("no_min_price"))
    )
    return priced.select("trip_id", F.lit("fare").alias("kind"), "request_path", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


def rejected_requests(outbound_answered: DataFrame, inbound_answered: DataFrame, priced: DataFrame) -> DataFrame:
    return (
        schedule_rejects(outbound_answered, "outbound")
        .unionByName(schedule_rejects(inbound_answered, "inbound"))
        .unionByName(fare_rejects(priced))
    )


def response_health(outbound_answered: DataFrame, inbound_answered: DataFrame, priced: DataFrame) -> DataFrame:
    """Per trip and request kind: requests, rejected, empty and retried."""
    def schedule(answered, kind):
        rejected = (F.col("response_id").isNull() | ~F.col("is_object") | ~F.col("has_flights"))
        empty = F.col("has_flights") & (F.size("sched.scheduledFlights") == 0)
        return answered.groupBy("trip_id").agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(rejected, 1)).alias("rejected"),
            F.count(F.when(empty, 1)).alias("empty"),
            F.count(F.when(F.col("fetch_count") > 1, 1)).alias("retried"),
        ).select("trip_id", F.lit(kind).alias("kind"), "requests", "rejected", "empty", "retried")

    fares = priced.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("outcome").isin("missing", "failed", "no_min_price"), 1)).alias("rejected"),
        F.count(F.when(F.col("outcome") == "no_quotes", 1)).alias("empty"),
        F.count(F.when(F.col("fetch_count") > 1, 1)).alias("retried"),
    ).select("trip_id", F.lit("fare").alias("kind"), "requests", "rejected", "empty", "retried")
    return schedule(outbound_answered, "outbound").unionByName(schedule(inbound_answered, "inbound")).unionByName(fares)


def asked_date(kind_col, path_col) -> F.Column:
    """The date a request path asks about: year/month/day after 'departing/'
    for schedule paths, the final yyyy-MM-dd for fare paths."""
    sched = F.regexp_extract(path_col, r"/departing/(\d+/\d+/\d+)", 1)
    sched_text = F.regexp_replace(sched, "/", "-")
    fare_text = F.regexp_extract(path_col, r"(\d{4}-\d{2}-\d{2})$", 1)
    text = F.when(kind_col == "schedule", sched_text).otherwise(fare_text)
    return parse_trip_date(text)


def late_responses(schedule: DataFrame, fares: DataFrame) -> DataFrame:
    """Every fetch landed on or after the date it asks about, or whose path
    names no readable date."""
    both = (
        schedule.select("response_id", "trip_id", "request_path", "fetched_at").withColumn("kind", F.lit("schedule"))
        .unionByName(fares.select("response_id", "trip_id", "request_path", "fetched_at")
                     .withColumn("kind", F.lit("fare")))
    )
    dated = both.withColumn("asked_date", asked_date(F.col("kind"), F.col("request_path"))).withColumn(
        "days_late", F.datediff(F.to_date("fetched_at"), F.col("asked_date")))
    return dated.filter(F.col("asked_date").isNull() | (F.col("days_late") >= 0)).select(
        "kind", "response_id", "trip_id", "request_path", "asked_date", F.col("days_late").cast("int"))


def calls_to_make(outbound_answered: DataFrame, inbound_answered: DataFrame, priced: DataFrame) -> DataFrame:
    """Request paths that no trip has a usable response for, each once, with
    the number of trips asking and of fetches they made so far."""
    def requests(table, kind, usable):
        return table.select(F.lit(kind).alias("kind"), "request_path", "trip_id", "fetch_count", usable.alias("usable"))

    flights = F.coalesce("has_flights", F.lit(False))
    asked = (
        requests(outbound_answered, "outbound", flights)
        .unionByName(requests(inbound_answered, "inbound", flights))
        .unionByName(requests(priced, "fare", F.col("outcome").isin("priced", "no_quotes")))
        .filter(F.col("request_path").isNotNull())
    )
    # A trip may name a home twice; its fetches of a path count once.
    by_trip = asked.groupBy("kind", "request_path", "trip_id").agg(
        F.max("usable").alias("usable"), F.max(F.coalesce("fetch_count", F.lit(0))).alias("fetches"))
    api = F.when(F.col("kind") == "fare", "fare").otherwise("schedule")
    return (
        by_trip.groupBy("kind", "request_path")
        .agg(F.max("usable").alias("usable"), F.count(F.lit(1)).alias("trips"), F.sum("fetches").alias("attempts"))
        .filter(~F.col("usable"))
        .select("kind", "request_path", asked_date(api, F.col("request_path")).alias("asked_date"), "trips", "attempts")
    )
