"""The collection run: from trips and landed responses to enriched legs.

For each valid trip the run builds the outbound request grid, answers it
from the landed schedule responses, decodes the legs, derives the reached
destinations and from them the return grid, answers and decodes that, prices
every (route, date) once from the landed fare responses, builds the trip's
airport and airline dimensions from the appendices, and enriches every leg.
The phases are one lazy plan; the barrier between outbound and return
collection is the aggregation of destinations.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.config import FARE_MARKET, HOME_AIRPORTS, OUTBOUND_REQUEST_HOURS
from farehop.operators import dimensions, enrich, health, quotes, scans, search
from farehop.sources.responses import landed

OUTPUT_ORDER = [
    "trip_id", "direction", "carrierFsCode", "flightNumber", "departureAirportFsCode", "arrivalAirportFsCode",
    "departureTime", "arrivalTime", "minFare",
]


class Collection:
    """The tables of one collection run, built lazily on first access.

    Each table is a lazy DataFrame. With ``materialize`` (for example a
    function writing the table to the shared checkpoint folder and reading it
    back) the decoded request answers (without raw bodies), the priced fare
    requests and the enriched legs are materialised once, the first time
    they are used, so a job writing several outputs decodes every body once
    and a job needing one output builds only what that output needs.
    """

    def __init__(self, trips: DataFrame, schedule_responses: DataFrame, fare_responses: DataFrame,
                 homes: Sequence[str] = HOME_AIRPORTS, hours: Sequence[int] = OUTBOUND_REQUEST_HOURS,
                 market: Sequence[str] = FARE_MARKET, on_missing: str = "drop_trip",
                 fetched_at: datetime | None = None,
                 materialize: Callable[[DataFrame], DataFrame] | None = None):
        self._trips, self._schedule, self._fares = trips, schedule_responses, fare_responses
        self._homes, self._hours, self._market = homes, hours, market
        self._on_missing, self._fetched_at = on_missing, fetched_at
        self._keep = materialize or (lambda df: df)

    @cached_property
    def validated(self) -> DataFrame:
        return search.validate_trips(self._trips, self._homes)

    @cached_property
    def _valid(self) -> DataFrame:
        return self.validated.filter("valid")

    def _for_run(self, responses: DataFrame) -> DataFrame:
        """Responses of this run's valid trips only: fetches of other trips
        are dropped before the landed-response aggregation shuffles bodies."""
        return responses.join(self._valid.select("trip_id"), "trip_id", "left_semi")

    def _landed_schedule(self, returns: bool) -> DataFrame:
        """Landed responses of one phase. Only return paths name both ends, so
        each body is shuffled for the phase that asks for it."""
        names_both = F.col("request_path").contains("/to/")
        return landed(self._for_run(self._schedule.filter(names_both if returns else ~names_both)))

    @cached_property
    def outbound_requests(self) -> DataFrame:
        return search.outbound_requests(self._valid, self._hours)

    @cached_property
    def outbound_answered(self) -> DataFrame:
        return self._keep(scans.answer(self.outbound_requests, self._landed_schedule(returns=False)).drop("body"))

    @cached_property
    def outbound_legs(self) -> DataFrame:
        return scans.scan_legs(self.outbound_answered, ["trip_id", "home", "home_position", "hour", "request_path"])

    @cached_property
    def destinations(self) -> DataFrame:
        return search.destinations(self.outbound_legs)

    @cached_property
    def inbound_requests(self) -> DataFrame:
        return search.inbound_requests(self.destinations, self._valid)

    @cached_property
    def inbound_answered(self) -> DataFrame:
        return self._keep(scans.answer(self.inbound_requests, self._landed_schedule(returns=True)).drop("body"))

    @cached_property
    def inbound_legs(self) -> DataFrame:
        return scans.scan_legs(self.inbound_answered,
                               ["trip_id", "destination", "home", "home_position", "request_path"])

    @cached_property
    def _both(self) -> DataFrame:
        leg_fields = ["trip_id"] + scans.LEG_FIELDS
        return (
            self.outbound_legs.select(*leg_fields).withColumn("direction", F.lit("outbound"))
            .unionByName(self.inbound_legs.select(*leg_fields).withColumn("direction", F.lit("inbound")))
        )

    @cached_property
    def fare_requests(self) -> DataFrame:
        return search.fare_requests(self._both, self._market)

    @cached_property
    def priced(self) -> DataFrame:
        return self._keep(quotes.price_requests(self.fare_requests, landed(self._for_run(self._fares))).drop("body"))

    @cached_property
    def airports(self) -> DataFrame:
        return dimensions.airport_dimension(self.outbound_answered, self.inbound_answered)

    @cached_property
    def airlines(self) -> DataFrame:
        return dimensions.airline_dimension(self.outbound_answered, self.inbound_answered)

    @cached_property
    def legs(self) -> DataFrame:
        legs = enrich.enrich_legs(self._both, self.priced, self.airports, self.airlines, on_missing=self._on_missing)
        legs = legs.select(*OUTPUT_ORDER, *[c for c in legs.columns if c not in OUTPUT_ORDER])
        if self._fetched_at is not None:
            stamp = F.lit(self._fetched_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
            legs = legs.withColumn("fetchedAt", stamp)
        return self._keep(legs)

    @cached_property
    def rejects(self) -> DataFrame:
        return health.rejected_requests(self.outbound_answered, self.inbound_answered, self.priced)


def collect(trips: DataFrame, schedule_responses: DataFrame, fare_responses: DataFrame,
            homes: Sequence[str] = HOME_AIRPORTS, hours: Sequence[int] = OUTBOUND_REQUEST_HOURS,
            market: Sequence[str] = FARE_MARKET, on_missing: str = "drop_trip",
            fetched_at: datetime | None = None,
            materialize: Callable[[DataFrame], DataFrame] | None = None) -> Collection:
    """Plans a collection run; see :class:`Collection`. ``legs`` are the
    enriched legs, carrying ``fetched_at`` as fetchedAt when given."""
    return Collection(trips, schedule_responses, fare_responses, homes, hours, market, on_missing,
                      fetched_at, materialize)
