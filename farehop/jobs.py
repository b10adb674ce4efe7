"""Ready-made jobs over a data folder of stored tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``<data_dir>/<table>.parquet``) and returns a DataFrame. Jobs
that store results write them under the session's store folder (see
:func:`farehop.session.store_root`), in a sub-folder tagged by the input
folder, and never delete anything.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehop.operators import dimensions, forecast, health, log_reports, offers, pairing, picks, quotes, runs, scans, search, sketches
from farehop.operators.fare_model import estimate_missing_fares, with_estimated_fares
from farehop.operators.legs import with_source_row_id
from farehop.plans import publish
from farehop.plans.collect import collect
from farehop.session import checkpoint_root, run_id
from farehop.sources import run_log, storage
from farehop.sources.leg_log import append_json_lines, conform_leg_log, read_exported, split_leg_log
from farehop.sources.responses import landed, landed_by_kind
from farehop.sources.tables import read_table, table_path
from farehop.streaming import batches
from farehop.streaming import jobs as streams

LOADED_COLUMNS = ["trip_id", "carrierFsCode", "flightNumber", "departureAirportFsCode", "arrivalAirportFsCode",
                  "departureTime", "arrivalTime", "minFare", "direction", "carrier_name", "fetchedAt"]
COLLECTED_COLUMNS = [
    "trip_id", "direction", "carrierFsCode", "flightNumber", "departureAirportFsCode", "arrivalAirportFsCode",
    "departureTime", "arrivalTime", "minFare", "departure_name", "departure_city", "departure_countryName",
    "departure_latitude", "departure_longitude", "arrival_name", "arrival_city", "arrival_countryName",
    "arrival_latitude", "arrival_longitude", "carrier_name",
]
SEARCH_COLUMNS = ["trip_id", "flight_id", "inbound_flight_id", "min_total_fare", "outbound_flights_per_day",
                  "inbound_flights_per_day", "is_true_total_price"]


# Inputs ----------------------------------------------------------------------

def leg_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored leg log with a per-row source identity."""
    return with_source_row_id(read_table(spark, data_dir, "leg_log"))


def _raw_log(spark, data_dir):
    return read_table(spark, data_dir, "leg_log")


def _trips(spark, data_dir):
    return read_table(spark, data_dir, "trips")


def _schedule(spark, data_dir):
    return read_table(spark, data_dir, "schedule_responses")


def _fares(spark, data_dir):
    return read_table(spark, data_dir, "fare_responses")


def _staging(spark: SparkSession):
    """Stages each decoded intermediate of a collection run once, for jobs
    that write several outputs from the same run."""
    counter = iter(range(1_000_000))
    return lambda df: storage.stage(spark, df, f"collect-{next(counter)}")


def _run(spark, data_dir, fetched_at=None, staged=True):
    """A collection run over a data folder. Staged runs write each decoded
    intermediate once to the shared checkpoint folder when first used."""
    return collect(_trips(spark, data_dir), _schedule(spark, data_dir), _fares(spark, data_dir),
                   fetched_at=fetched_at, materialize=_staging(spark) if staged else None)


# Round trips from the leg log ------------------------------------------------

def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's evening round trips from the leg log, cheapest first."""
    return pairing.round_trips(leg_log(spark, data_dir), pairing.ITINERARY_SUMMARY)


def round_trips_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trips flown by allow-listed carriers on both legs."""
    from farehop.config import DEFAULT_CARRIER_ALLOW_LIST
    return pairing.round_trips(leg_log(spark, data_dir), pairing.ITINERARY_SUMMARY,
                               carriers=DEFAULT_CARRIER_ALLOW_LIST)


def round_trips_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trips with real returns only, after arrival, back home."""
    return pairing.round_trips_strict(_raw_log(spark, data_dir), pairing.ITINERARY_SUMMARY)


def round_trips_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's round trips over the current legs only: a leg appended
    again by a rerun counts once, with its latest fetch."""
    return pairing.round_trips(_raw_log(spark, data_dir), pairing.ITINERARY_SUMMARY, latest_only=True)


def round_trips_whole_log_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trips paired across the whole log, as the whole-log search does,
    but only with returns leaving on the outbound day or up to three days
    later, so runs of other weekends no longer multiply the pairs; per-day
    counts are over these pairs."""
    return pairing.round_trips(leg_log(spark, data_dir), SEARCH_COLUMNS, per_trip=False, return_within_days=3)


def round_trips_whole_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trips paired across trips and weekends of the whole log."""
    return pairing.round_trips(leg_log(spark, data_dir), SEARCH_COLUMNS, per_trip=False)


def weekend_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced round trips that no other of their trip beats on both fare and stay."""
    return picks.weekend_picks(_raw_log(spark, data_dir))


def departure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged legs that qualify as evening outbound or evening return legs."""
    return pairing.departure_windows(_raw_log(spark, data_dir))


def route_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pairs per trip, side, day of month and route."""
    return pairing.route_day_counts(_raw_log(spark, data_dir))


def top_trips_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cheapest fully priced round trips of each trip."""
    return log_reports.top_trips_per_trip(_raw_log(spark, data_dir))


def cheapest_trip_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip and destination, the cheapest fully priced round trip and how many reach it."""
    return log_reports.cheapest_trip_per_destination(_raw_log(spark, data_dir))


def weekend_price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest fully priced round trip per outbound date and destination across trips."""
    return log_reports.weekend_price_calendar(_raw_log(spark, data_dir))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per logged trip: legs, destinations, round trips and the cheapest."""
    return log_reports.trip_summary(_raw_log(spark, data_dir), _trips(spark, data_dir))


# Row-level derivations and reports over the leg log -----------------------------

def lowcost_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The low-cost flag of each logged leg's carrier."""
    return log_reports.lowcost_flags(_raw_log(spark, data_dir))


def leg_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight id and destination map label of each logged leg."""
    return log_reports.leg_labels(_raw_log(spark, data_dir))


def leg_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, time of day, hour and day of month of each logged leg's departure."""
    return log_reports.leg_time_parts(_raw_log(spark, data_dir))


def total_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged leg's fare as a number, as a rounded integer, and doubled as a pair total."""
    return log_reports.total_fare(_raw_log(spark, data_dir))


def destination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip and destination, outbound and return legs logged and whether both exist."""
    return log_reports.destination_coverage(_raw_log(spark, data_dir))


def carrier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of the logged legs per home airport and departure month."""
    return log_reports.carrier_share(_raw_log(spark, data_dir))


def lowcost_share_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs per route and the share flown by low-cost carriers."""
    return log_reports.lowcost_share_by_route(_raw_log(spark, data_dir))


def route_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs, priced legs and fare range per route and departure date."""
    return log_reports.route_fare_stats(_raw_log(spark, data_dir))


def unpriced_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs without a fare per trip and direction."""
    return log_reports.unpriced_legs(_raw_log(spark, data_dir))


def hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged legs and distinct flights per departure airport, direction and hour."""
    return log_reports.hourly_departures(_raw_log(spark, data_dir))


def codeshare_wetlease_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged legs sold under codeshare or flown by another operator."""
    return log_reports.codeshare_wetlease_legs(_raw_log(spark, data_dir))


def fare_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and median fare by days between fetch and departure, per direction."""
    return log_reports.fare_by_lead_time(_raw_log(spark, data_dir))


def fare_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance and fare per kilometre of every priced logged leg."""
    return log_reports.fare_per_km(_raw_log(spark, data_dir))


def duplicate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose log holds legs appended more than once by reruns or restarts."""
    return log_reports.duplicate_runs(_raw_log(spark, data_dir))


def log_airport_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes whose enriched records drift across logged legs."""
    return log_reports.log_airport_variants(_raw_log(spark, data_dir))


def carrier_fare_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by average logged fare, with the low-cost flag of their usual name."""
    return log_reports.carrier_fare_ranking(_raw_log(spark, data_dir))


def log_trip_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged legs that contradict their trip, with the first reason."""
    return log_reports.log_trip_consistency(_raw_log(spark, data_dir), _trips(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles per route over the priced logged legs."""
    return sketches.approx_fare_quantiles(_raw_log(spark, data_dir))


def approx_destination_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct destinations per home airport and departure month (HLL sketches)."""
    return sketches.approx_destination_count(_raw_log(spark, data_dir))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes carrying at least 1 % of all logged legs."""
    return sketches.frequent_routes(_raw_log(spark, data_dir))


def fare_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated fares of the unpriced logged legs."""
    return estimate_missing_fares(_raw_log(spark, data_dir))


def estimated_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's round trips ranked with estimated fares standing in for
    missing ones, so unpriced trips no longer rank first; ``estimated`` says
    whether either leg's fare is an estimate."""
    legs = with_estimated_fares(leg_log(spark, data_dir))
    pairs = pairing.pair_legs(legs, extra=["fare_estimated"]).withColumn(
        "estimated", F.col("fare_estimated") | F.col("inbound_fare_estimated"))
    return pairing.rank_itineraries(pairs, ["trip_id", "flight_id", "inbound_flight_id", "minFare",
                                            "inbound_minFare", "min_total_fare", "estimated"])


# Collection from landed responses ------------------------------------------------

def validated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips; invalid ones are also written to the trip quarantine."""
    checked = search.validate_trips(_trips(spark, data_dir))
    path = f"{storage.output_path(spark, 'trip_quarantine', data_dir)}/run={run_id()}"
    publish.write_report(checked.filter(~F.col("valid")), path)
    return checked


def outbound_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outbound schedule grid: every valid trip, home and hour 6 to 23."""
    return search.outbound_requests(search.valid_trips(_trips(spark, data_dir)))


def landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one landed response per kind, trip and request path, with its fetch count."""
    return landed_by_kind(_schedule(spark, data_dir), _fares(spark, data_dir))


def outbound_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs decoded from the landed responses of the outbound grid."""
    legs = _run(spark, data_dir, staged=False).outbound_legs
    return legs.select("trip_id", "carrierFsCode", "flightNumber", "departureAirportFsCode", "arrivalAirportFsCode",
                       "departureTime", "arrivalTime", "home", "hour", "stops", "arrivalTerminal")


def destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct destinations reached by each trip's outbound legs, which drive the return grid."""
    return _run(spark, data_dir, staged=False).destinations


def inbound_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The return schedule grid: each reached destination to each home on the return date."""
    return _run(spark, data_dir, staged=False).inbound_requests


def inbound_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs decoded from the landed responses of the return grid."""
    legs = _run(spark, data_dir, staged=False).inbound_legs
    return legs.select("trip_id", "carrierFsCode", "flightNumber", "departureAirportFsCode", "arrivalAirportFsCode",
                       "departureTime", "arrivalTime", "destination", "home")


def return_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legs leaving a reached destination for a home on the return date."""
    run = _run(spark, data_dir)
    valid = run.validated.filter("valid")
    kept = scans.return_candidates(run.inbound_legs, run.inbound_requests, valid)
    return kept.select("trip_id", "carrierFsCode", "flightNumber", "departureAirportFsCode", "arrivalAirportFsCode",
                       "departureTime", "arrivalTime")


def fare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fare request keys (trip, route, date) of the scanned legs, with their paths."""
    return _run(spark, data_dir).fare_requests


def first_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fare request priced by the first quote of its landed response, with the outcome."""
    return _run(spark, data_dir).priced.select(*quotes.FARE_KEYS, "min_fare", "outcome")


def quote_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each priced fare request, the first quote used against the lowest offered."""
    run = _run(spark, data_dir)
    return quotes.quote_order_gap(run.fare_requests, landed(_fares(spark, data_dir)))


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule and fare requests whose response could not be used, with the reason."""
    return _run(spark, data_dir).rejects


def airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip, each airport code with the first appendix record seen for it."""
    return _run(spark, data_dir).airports.select("trip_id", "fs", "name", "city", "countryName", "latitude",
                                                  "longitude")


def airline_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip, each airline code with the first appendix record seen for it."""
    return _run(spark, data_dir).airlines.select("trip_id", "fs", "name")


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, rejects, empty answers and retries per trip and request kind."""
    run = _run(spark, data_dir)
    return health.response_health(run.outbound_answered, run.inbound_answered, run.priced)


def appendix_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes whose appendix records disagree within a trip, with the names seen and the one kept."""
    run = _run(spark, data_dir)
    return dimensions.appendix_conflicts(run.outbound_answered, run.inbound_answered)


def late_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches that landed on or after the date they ask about."""
    return health.late_responses(_schedule(spark, data_dir), _fares(spark, data_dir))


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _log_collection(spark, data_dir, run) -> None:
    """Appends a collection's legs to the collected leg log and writes its
    reject report.

    A trip's run is named by what had landed for it, so a collection that
    stopped and starts again adds each trip's legs once, and one that has new
    responses adds the trip's legs again with their new fetch time.
    """
    landed = runs.landed_by_trip(_schedule(spark, data_dir), _fares(spark, data_dir))
    ids = landed.select("trip_id", F.concat_ws("-", "trip_id", "fetches", F.date_format("latest_fetch", "yyyyMMddHHmmss")).alias("run_id"))
    ids = ids.join(run.validated.filter("valid").select("trip_id"), "trip_id", "left_semi")
    run_log.append_runs(spark, run.legs.join(ids, "trip_id"), ids, storage.output_path(spark, "collected_leg_log", data_dir))
    publish.write_report(run.rejects, f"{storage.output_path(spark, 'collection_rejects', data_dir)}/run={run_id()}")


def collect_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A whole collection run: enriched legs of every valid trip, appended to
    the collected leg log (once, even over restarts), with the reject report
    and the trip quarantine written alongside."""
    run = _run(spark, data_dir, fetched_at=_now())
    publish.write_report(run.validated.filter(~F.col("valid")),
                         f"{storage.output_path(spark, 'trip_quarantine', data_dir)}/run={run_id()}")
    _log_collection(spark, data_dir, run)
    return run.legs.select(*COLLECTED_COLUMNS)


def collect_legs_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collects the trips that had responses land since their last finished
    run, and logs their legs as ``collect_legs`` does."""
    landed = runs.landed_by_trip(_schedule(spark, data_dir), _fares(spark, data_dir))
    due = runs.due_trips(landed, read_table(spark, data_dir, "collection_runs"))
    run = collect(_trips(spark, data_dir).join(due, "trip_id", "left_semi"), _schedule(spark, data_dir),
                  _fares(spark, data_dir), fetched_at=_now(), materialize=_staging(spark))
    _log_collection(spark, data_dir, run)
    return run.legs.select(*COLLECTED_COLUMNS)


def collect_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collects each trip once per recorded run, from what had landed when the
    run started, and appends the legs of runs the log doesn't hold yet."""
    recorded = read_table(spark, data_dir, "collection_runs")
    run = collect(runs.seen_by_runs(_trips(spark, data_dir), recorded),
                  runs.seen_by_runs(_schedule(spark, data_dir), recorded, "fetched_at"),
                  runs.seen_by_runs(_fares(spark, data_dir), recorded, "fetched_at"), materialize=_staging(spark))
    legs = run.legs.withColumnRenamed("trip_id", "run_id").join(
        recorded.select("run_id", "trip_id", F.col("started_at").alias("fetchedAt")), "run_id")
    text_id = F.col("run_id").cast("string")
    run_log.append_runs(spark, legs.withColumn("run_id", text_id), recorded.select(text_id.alias("run_id")),
                        storage.output_path(spark, "run_leg_log", data_dir))
    return legs.select("run_id", *COLLECTED_COLUMNS, "fetchedAt")


def calls_to_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule and fare calls that no trip has a usable response for, each path once."""
    run = _run(spark, data_dir)
    return health.calls_to_make(run.outbound_answered, run.inbound_answered, run.priced)


def fare_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each trip's fares moved from run to run, to tell whether to book or wait."""
    return runs.fare_changes(read_table(spark, data_dir, "run_log"), read_table(spark, data_dir, "collection_runs"))


def destination_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each run changed for its searcher: destinations that came, went, or
    whose cheapest round trip got cheaper or dearer."""
    return offers.destination_updates(read_table(spark, data_dir, "run_log"), read_table(spark, data_dir, "collection_runs"))


def fare_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each fare was expected to be, judged by earlier runs. Forecasts for
    the days left until departure are stored, to tell whether waiting pays."""
    past, ahead = forecast.with_forecasts(read_table(spark, data_dir, "run_log"), read_table(spark, data_dir, "collection_runs"))
    publish.write_report(ahead, f"{storage.output_path(spark, 'fare_outlook', data_dir)}/run={run_id()}")
    return past


def log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs that only one of the older log and the run-tagged log holds."""
    return log_reports.log_differences({name: read_table(spark, data_dir, name) for name in ("leg_log", "run_log")})


def weekend_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect legs from landed responses, then pair, price and rank each
    trip's round trips; legs, itineraries and rejects are stored."""
    run = _run(spark, data_dir, fetched_at=_now())
    _log_collection(spark, data_dir, run)
    found = pairing.pair_legs(run.legs).drop("_otag", "_itag")
    appended = publish.append_itineraries(spark, found, storage.output_path(spark, "search_itineraries", data_dir))
    return appended.orderBy("min_total_fare", F.col("flight_id").asc_nulls_last(),
                            F.col("inbound_flight_id").asc_nulls_last()).select(*SEARCH_COLUMNS)


# Loading, storing and publishing --------------------------------------------------

def load_leg_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed leg log, written partitioned by departure date and direction,
    with unparsable rows written to the quarantine; returns the typed rows
    read back from the written table, with every column of the log.

    The rows written to each side are counted on the way. If they don't add up
    to the rows read, the load fails."""
    return publish.load_log(
        spark, conform_leg_log(_raw_log(spark, data_dir)),
        f"{storage.output_path(spark, 'leg_log_typed', data_dir)}/run={run_id()}",
        f"{storage.output_path(spark, 'leg_log_quarantine', data_dir)}/run={run_id()}",
    )


def leg_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed legs appended as JSON lines in the log's layout and read back."""
    typed, _ = split_leg_log(_raw_log(spark, data_dir))
    path = f"{storage.output_path(spark, 'leg_log_export', data_dir)}/run={run_id()}"
    append_json_lines(typed, path)
    return read_exported(spark, path).select("trip_id", "carrierFsCode", "flightNumber", "departureTime", "minFare",
                                             "fetchedAt")


def merge_latest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-legs table after upserting the whole log."""
    typed, _ = split_leg_log(_raw_log(spark, data_dir))
    current = publish.merge_latest(spark, typed, storage.output_path(spark, "current_legs", data_dir))
    return current.select(*LOADED_COLUMNS)


def append_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked round trips appended to the itinerary table with a load stamp."""
    found = pairing.round_trips(leg_log(spark, data_dir), pairing.ITINERARY_COLUMNS)
    appended = publish.append_itineraries(spark, found, storage.output_path(spark, "itineraries", data_dir))
    return appended.select("trip_id", "flight_id", "inbound_flight_id", "min_total_fare", "is_true_total_price",
                           "loaded_at")


def itinerary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked round trips published as the view ``weekend_itineraries``."""
    found = pairing.round_trips(leg_log(spark, data_dir), pairing.ITINERARY_SUMMARY)
    view = publish.publish_view(spark, found, "weekend_itineraries")
    return view.select("trip_id", "flight_id", "inbound_flight_id", "min_total_fare", "expires_at")


def shared_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked round trips with all their columns, published as the catalog's
    view ``shared_weekend_itineraries`` for other sessions."""
    found = pairing.round_trips(leg_log(spark, data_dir), pairing.ITINERARY_COLUMNS)
    return publish.publish_table(spark, found, "shared_weekend_itineraries",
                                 storage.output_path(spark, "shared_itineraries", data_dir))


# Streaming ------------------------------------------------------------------------

def _stream_paths(spark, job, data_dir):
    # Sinks are tied to the checkpoint folder, so a new checkpoint starts new
    # sinks and a restart with the same checkpoint resumes the same ones.
    tag = storage.dataset_tag(data_dir + "|" + checkpoint_root(spark))
    return f"{storage.store_root(spark)}/streams/{job}/{tag}", batches.checkpoint_location(spark, job, tag)


def leg_log_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leg log ingested incrementally into the typed table and quarantine."""
    root, ck = _stream_paths(spark, "leg_log_ingest", data_dir)
    typed, _ = streams.ingest_leg_log(spark, table_path(data_dir, "leg_log"), root + "/typed",
                                      root + "/quarantine", ck)
    return typed.select("trip_id", "carrierFsCode", "flightNumber", "departureTime", "minFare", "fetchedAt")


def responses_stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs decoded from schedule responses as they stream in, superseded fetches replaced."""
    root, ck = _stream_paths(spark, "responses_decode", data_dir)
    out = streams.decode_responses_stream(spark, table_path(data_dir, "schedule_responses"),
                                          _trips(spark, data_dir), root, ck)
    return out


def fares_stream_first_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current first-quote fare per request path, maintained as fare responses stream in."""
    root, ck = _stream_paths(spark, "latest_fare_quotes", data_dir)
    return streams.first_quote_stream(spark, table_path(data_dir, "fare_responses"), root, ck)


def round_trips_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's round trips, refreshed whenever new legs for it stream in."""
    root, ck = _stream_paths(spark, "round_trips_on_arrival", data_dir)
    return streams.round_trips_on_arrival(spark, table_path(data_dir, "leg_log"), root, ck, SEARCH_COLUMNS)
