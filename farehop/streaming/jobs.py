"""The streaming jobs. Each runs with ``trigger(availableNow=True)``: it
processes the input available now, in micro-batches, then stops; its
checkpoint lets the next start resume where it stopped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehop.operators import pairing
from farehop.plans.collect import collect
from farehop.sources.leg_log import split_leg_log
from farehop.sources.responses import decode_fare
from farehop.streaming import batches


def _stream(spark: SparkSession, path: str, max_files: int | None):
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(batches.stream_source_path(spark, path))


def ingest_leg_log(spark: SparkSession, source: str, typed_path: str, quarantine_path: str,
                   checkpoint: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Streams the raw leg log into the typed table (partitioned by
    departure date and direction) and the quarantine. Two file-sink queries,
    each exactly-once through its own checkpoint and sink log."""
    raw = _stream(spark, source, max_files)
    typed, quarantine = split_leg_log(raw)
    typed = typed.withColumn("departure_date", F.to_date("departureTime"))
    q1 = (typed.writeStream.format("parquet").partitionBy("departure_date", "direction")
          .option("checkpointLocation", checkpoint + "/typed").trigger(availableNow=True).start(typed_path))
    q2 = (quarantine.writeStream.format("parquet").option("checkpointLocation", checkpoint + "/quarantine")
          .trigger(availableNow=True).start(quarantine_path))
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.parquet(typed_path), spark.read.parquet(quarantine_path)


def _latest_quotes(quotes: DataFrame) -> DataFrame:
    """Per request, the quote of its latest fetch, ties to the higher response_id.
    Applied to parts of the quotes and then to what is left, it gives the same rows."""
    latest = F.max_by(F.struct("min_fare", "fetched_at", "response_id"), F.struct("fetched_at", "response_id"))
    return quotes.groupBy("trip_id", "request_path").agg(latest.alias("w")).select("trip_id", "request_path", "w.*")


def first_quote_stream(spark: SparkSession, source: str, sink_root: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """The first-quote price of each (trip_id, request_path), from its latest
    landed fare response.

    The stream keeps no state: each batch stores its own latest quotes, and
    those of all batches are merged when read. The order in which responses
    land doesn't matter."""
    def sink(batch: DataFrame, batch_id: int):
        quotes = decode_fare(batch).withColumn("min_fare", F.col("first_price"))
        batches.write_batch_once(spark, sink_root, batch_id, {"quotes": _latest_quotes(quotes)})

    (_stream(spark, source, max_files).writeStream.foreachBatch(sink)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    quotes = batches.read_part(spark, sink_root, "quotes")
    if quotes is None:
        quotes = spark.createDataFrame([], "trip_id bigint, request_path string, min_fare double, fetched_at timestamp_ntz, response_id bigint")
    return _latest_quotes(quotes).drop("response_id")


def _per_trip_refresh(spark: SparkSession, source: str, sink_root: str, checkpoint: str,
                      compute, max_files: int | None) -> DataFrame:
    """Shared loop: each batch lands its raw rows in a bronze part, then
    recomputes the complete result of every trip the batch touched from all
    raw rows of those trips, and records the touched trips."""
    raw_stream = _stream(spark, source, max_files)

    def sink(batch: DataFrame, batch_id: int):
        if batches.committed_attempt(spark, sink_root, batch_id) is not None:
            return
        batch = batch.withColumn(batches.TRIP_BUCKET, batches.trip_bucket("trip_id"))
        trips = batch.select("trip_id", batches.TRIP_BUCKET).distinct()
        # The raw history is stored sorted by a bucket of trip_id, so the
        # filter on the touched buckets (a bounded list of small ints) skips
        # most row groups through their min/max statistics.
        buckets = [r[0] for r in trips.select(batches.TRIP_BUCKET).distinct().collect()]
        history = batches.read_part(spark, sink_root, "raw")
        seen = batch
        if history is not None:
            old = history.filter(F.col(batches.TRIP_BUCKET).isin(buckets)).select(*batch.columns)
            seen = old.unionByName(batch)
        affected = seen.join(trips.select("trip_id"), "trip_id", "left_semi").drop(batches.TRIP_BUCKET)
        batches.write_batch_once(spark, sink_root, batch_id,
                                 {"raw": batch.sortWithinPartitions(batches.TRIP_BUCKET),
                                  "keys": trips.select("trip_id"), "rows": compute(affected)})

    (raw_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    current = batches.current_rows(spark, sink_root, ["trip_id"])
    if current is None:
        # No batch has landed yet: the result of an empty input.
        current = compute(spark.read.schema(raw_stream.schema).parquet(source).limit(0))
    return current


def round_trips_on_arrival(spark: SparkSession, source: str, sink_root: str, checkpoint: str,
                           columns=pairing.ITINERARY_SUMMARY, max_files: int | None = None) -> DataFrame:
    """Keeps each trip's ranked round trips equal to the batch query over
    all of the trip's logged legs, replacing them whenever its legs change."""
    return _per_trip_refresh(spark, source, sink_root, checkpoint,
                             lambda legs: pairing.pair_legs(legs).select(*columns), max_files)


def decode_responses_stream(spark: SparkSession, source: str, trips: DataFrame, sink_root: str,
                            checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Decodes landed schedule responses into outbound and return legs as they
    arrive. A later fetch of a path supersedes an earlier one, so each batch
    recomputes the scans of the trips it touched from all their responses."""
    def compute(responses: DataFrame) -> DataFrame:
        touched = trips.join(responses.select("trip_id").distinct(), "trip_id", "left_semi")
        run = collect(touched, responses, responses.limit(0))
        out = run.outbound_legs.withColumn("direction", F.lit("outbound"))
        inb = run.inbound_legs.withColumn("direction", F.lit("inbound"))
        cols = ["trip_id", "response_id", "direction", "carrierFsCode", "flightNumber",
                "departureAirportFsCode", "arrivalAirportFsCode", "departureTime"]
        return out.select(*cols).unionByName(inb.select(*cols))

    return _per_trip_refresh(spark, source, sink_root, checkpoint, compute, max_files)
