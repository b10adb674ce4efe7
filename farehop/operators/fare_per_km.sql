-- Haversine distance and fare per kilometre of every priced leg with coordinates.
WITH l AS (
  SELECT *, CASE WHEN isnan(try_cast(minFare AS DOUBLE)) THEN NULL ELSE try_cast(minFare AS DOUBLE) END AS fare
  FROM leg_log
),
d AS (
  SELECT trip_id, departureAirportFsCode, arrivalAirportFsCode, fare,
    2 * 6371.0 * asin(least(1.0, sqrt(
      pow(sin((radians(arrival_latitude) - radians(departure_latitude)) / 2), 2) +
      cos(radians(departure_latitude)) * cos(radians(arrival_latitude)) *
      pow(sin((radians(arrival_longitude) - radians(departure_longitude)) / 2), 2)))) AS distance_km
  FROM l
  WHERE fare IS NOT NULL AND departure_latitude IS NOT NULL AND departure_longitude IS NOT NULL
    AND arrival_latitude IS NOT NULL AND arrival_longitude IS NOT NULL
)
SELECT *, CASE WHEN distance_km <> 0 THEN fare / distance_km END AS fare_per_km FROM d
