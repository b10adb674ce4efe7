-- Round trips over the whole log, paired across trips, with returns leaving on
-- the outbound day or up to three days later; per-day counts over those pairs.
WITH legs AS (
  SELECT *,
    CASE WHEN regexp_full_match(departureTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
         THEN try_strptime(departureTime, '%Y-%m-%dT%H:%M:%S.%g') END AS dep,
    CASE WHEN isnan(try_cast(minFare AS DOUBLE)) THEN NULL ELSE try_cast(minFare AS DOUBLE) END AS fare
  FROM leg_log
),
o AS (SELECT * FROM legs WHERE dep IS NOT NULL AND direction = 'outbound' AND hour(dep) BETWEEN 17 AND 21),
i AS (SELECT * FROM legs WHERE dep IS NOT NULL AND hour(dep) BETWEEN 16 AND 22),
pairs AS (
  SELECT o.trip_id,
    o.carrierFsCode || o.flightNumber || ' ' || strftime(o.dep, '%Y-%m-%d') AS flight_id,
    i.carrierFsCode || i.flightNumber || ' ' || strftime(i.dep, '%Y-%m-%d') AS inbound_flight_id,
    coalesce(CAST(round(o.fare) AS BIGINT) + CAST(round(i.fare) AS BIGINT), 0) AS min_total_fare,
    day(o.dep) AS o_day, o.departureAirportFsCode AS o_from, o.arrivalAirportFsCode AS dest,
    day(i.dep) AS i_day, i.arrivalAirportFsCode AS i_to
  FROM o JOIN i ON o.arrivalAirportFsCode = i.departureAirportFsCode
    AND CAST(i.dep AS DATE) BETWEEN CAST(o.dep AS DATE) AND CAST(o.dep AS DATE) + INTERVAL 3 DAY
)
SELECT trip_id, flight_id, inbound_flight_id, min_total_fare,
  count(*) OVER (PARTITION BY o_day, o_from, dest) AS outbound_flights_per_day,
  count(*) OVER (PARTITION BY i_day, dest, i_to) AS inbound_flights_per_day,
  CASE WHEN count(*) OVER (PARTITION BY o_day, o_from, dest) = 1
        AND count(*) OVER (PARTITION BY i_day, dest, i_to) = 1 THEN 'Y' ELSE 'N' END AS is_true_total_price
FROM pairs
ORDER BY min_total_fare
