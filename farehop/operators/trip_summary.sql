-- One line per logged trip: legs, destinations, round trips and the cheapest priced one.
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
),
t AS (
  SELECT trip_id,
    CASE WHEN regexp_full_match(outbound_date, '\d{4}-\d{1,2}-\d{1,2}') AND regexp_full_match(inbound_date, '\d{4}-\d{1,2}-\d{1,2}')
      THEN CAST(try_strptime(outbound_date, '%Y-%m-%d') AS DATE) END AS od,
    CASE WHEN regexp_full_match(outbound_date, '\d{4}-\d{1,2}-\d{1,2}') AND regexp_full_match(inbound_date, '\d{4}-\d{1,2}-\d{1,2}')
      THEN CAST(try_strptime(inbound_date, '%Y-%m-%d') AS DATE) END AS id
  FROM trips
),
l AS (
  SELECT trip_id, count(*) AS legs, count(DISTINCT arrivalAirportFsCode) FILTER (WHERE direction = 'outbound') AS destinations
  FROM leg_log GROUP BY trip_id
),
p AS (
  SELECT trip_id, count(*) AS itineraries, count(total) AS priced_itineraries, min(total) AS cheapest
  FROM pairs GROUP BY trip_id
)
SELECT l.trip_id, CASE WHEN t.od IS NOT NULL AND t.id IS NOT NULL THEN t.od END AS outbound_date,
  CASE WHEN t.od IS NOT NULL AND t.id IS NOT NULL THEN t.id END AS inbound_date,
  l.legs, l.destinations, coalesce(p.itineraries, 0) AS itineraries,
  coalesce(p.priced_itineraries, 0) AS priced_itineraries, p.cheapest
FROM l LEFT JOIN p USING (trip_id) LEFT JOIN t USING (trip_id)
