-- Cheapest fully priced round trip per trip and destination, from the explicit pairs.
WITH legs AS (
  SELECT *,
    CASE WHEN regexp_full_match(departureTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_strptime(departureTime, '%Y-%m-%dT%H:%M:%S.%g') END AS dep,
    CAST(round(CASE WHEN isnan(try_cast(minFare AS DOUBLE)) THEN NULL ELSE try_cast(minFare AS DOUBLE) END) AS BIGINT) AS fint
  FROM leg_log
),
o AS (SELECT * FROM legs WHERE dep IS NOT NULL AND direction = 'outbound' AND hour(dep) BETWEEN 17 AND 21),
i AS (SELECT * FROM legs WHERE dep IS NOT NULL AND hour(dep) BETWEEN 16 AND 22),
pairs AS (
  SELECT o.trip_id, o.arrivalAirportFsCode AS destination, CAST(o.dep AS DATE) AS departureDate,
    o.carrierFsCode || o.flightNumber || ' ' || strftime(o.dep, '%Y-%m-%d') AS flight_id,
    i.carrierFsCode || i.flightNumber || ' ' || strftime(i.dep, '%Y-%m-%d') AS inbound_flight_id,
    o.fint AS o_fare, i.fint AS i_fare, o.fint + i.fint AS total,
    day(o.dep) AS o_day, o.departureAirportFsCode AS o_from, day(i.dep) AS i_day, i.arrivalAirportFsCode AS i_to
  FROM o JOIN i ON o.trip_id = i.trip_id AND o.arrivalAirportFsCode = i.departureAirportFsCode
)
SELECT trip_id, destination, min(total) AS min_total_fare,
  count(*) FILTER (WHERE total = (SELECT min(p2.total) FROM pairs p2 WHERE p2.trip_id = pairs.trip_id
    AND p2.destination = pairs.destination AND p2.total IS NOT NULL)) AS cheapest_pairs,
  count(*) AS pairs
FROM pairs WHERE total IS NOT NULL GROUP BY trip_id, destination
