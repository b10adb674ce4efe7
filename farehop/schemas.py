"""Explicit schemas of the response bodies and of the leg log's JSON layout.

Response bodies are decoded with these schemas instead of inferred ones: a fare
column mixing numbers and 'NaN', or time texts, would otherwise be guessed as
strings, and inference needs an extra pass over the data.
"""

from pyspark.sql import types as T

S, D, L, B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()
STRINGS = T.ArrayType(S)

LEG = T.StructType([
    T.StructField("carrierFsCode", S),
    T.StructField("flightNumber", S),
    T.StructField("departureAirportFsCode", S),
    T.StructField("arrivalAirportFsCode", S),
    T.StructField("stops", L),
    T.StructField("arrivalTerminal", S),
    T.StructField("departureTime", S),
    T.StructField("arrivalTime", S),
    T.StructField("flightEquipmentIataCode", S),
    T.StructField("isCodeshare", B),
    T.StructField("isWetlease", B),
    T.StructField("serviceType", S),
    T.StructField("serviceClasses", STRINGS),
    T.StructField("trafficRestrictions", STRINGS),
    # Codeshare entries are objects; each is kept as its JSON text.
    T.StructField("codeshares", STRINGS),
    T.StructField("wetleaseOperatorFsCode", S),
    T.StructField("referenceCode", S),
])

AIRPORT = T.StructType([
    T.StructField("fs", S),
    T.StructField("iata", S),
    T.StructField("icao", S),
    T.StructField("name", S),
    T.StructField("city", S),
    T.StructField("countryCode", S),
    T.StructField("countryName", S),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
    T.StructField("elevationFeet", L),
])

AIRLINE = T.StructType([
    T.StructField("fs", S),
    T.StructField("iata", S),
    T.StructField("icao", S),
    T.StructField("name", S),
    T.StructField("active", B),
])

SCHEDULE_BODY = T.StructType([
    T.StructField("scheduledFlights", T.ArrayType(LEG)),
    T.StructField("appendix", T.StructType([
        T.StructField("airports", T.ArrayType(AIRPORT)),
        T.StructField("airlines", T.ArrayType(AIRLINE)),
    ])),
])

QUOTE = T.StructType([
    T.StructField("QuoteId", L),
    T.StructField("MinPrice", D),
    T.StructField("Direct", B),
    T.StructField("QuoteDateTime", S),
])

FARE_BODY = T.StructType([
    T.StructField("Quotes", T.ArrayType(QUOTE)),
])

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

AIRPORT_ATTRS = [f.name for f in AIRPORT.fields]
AIRLINE_ATTRS = [f.name for f in AIRLINE.fields]

# The enriched leg log as written in JSON lines: leg fields, fare text,
# direction, prefixed airport and carrier attributes and the fetch stamp.
LEG_LOG = T.StructType(
    [T.StructField("trip_id", L)]
    + list(LEG.fields)
    + [T.StructField("minFare", S), T.StructField("direction", S)]
    + [T.StructField("departure_" + f.name, f.dataType) for f in AIRPORT.fields]
    + [T.StructField("arrival_" + f.name, f.dataType) for f in AIRPORT.fields]
    + [T.StructField("carrier_" + f.name, f.dataType) for f in AIRLINE.fields]
    + [T.StructField("fetchedAt", S)]
)
