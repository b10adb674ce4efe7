-- Round trips of each trip, as DuckDB SQL over the leg log: evening outbound
-- legs paired with evening legs leaving their destination, fares rounded half
-- away from zero before adding (0 when one is missing), per-day pair counts
-- by day of month and route, cheapest first.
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
  SELECT
    o.trip_id,
    o.carrierFsCode || o.flightNumber || ' ' || strftime(o.dep, '%Y-%m-%d') AS flight_id,
    o.departureAirportFsCode,
    o.arrivalAirportFsCode,
    regexp_replace(CAST(CAST(o.arrival_latitude AS DECIMAL(12,6)) AS VARCHAR), '\.?0+$', '') || ',' ||
      regexp_replace(CAST(CAST(o.arrival_longitude AS DECIMAL(12,6)) AS VARCHAR), '\.?0+$', '') ||
      ' (' || o.arrival_city || ')' AS arrival_city_lat_lon,
    CAST(o.dep AS DATE) AS departureDate,
    strftime(o.dep, '%H:%M:%S') AS departureTime,
    hour(o.dep) AS departureHour,
    o.carrier_name,
    CASE WHEN lower(o.carrier_name) IN ('aegean airlines', 'aer lingus', 'air europa', 'air italy', 'airbaltic',
      'anadolujet', 'atlasjet', 'blu-express', 'blue air', 'brussels airlines', 'condor', 'corendon', 'easyjet',
      'eurowings', 'flybaboo', 'flybe', 'helvetic', 'jet2', 'jetairfly', 'laudamotion', 'loganair', 'norwegian',
      'norwegian air shuttle', 'onur air', 'pegasus', 'ryanair', 'smartwings', 'thomas cook airlines',
      'tui airways', 'tuifly', 'vueling', 'wind-jet', 'wizz air', 'wizz air uk', 'wizzair', 'wow air')
      THEN 'Y' ELSE 'N' END AS is_lowcost,
    o.fare AS minFare,
    i.carrierFsCode || i.flightNumber || ' ' || strftime(i.dep, '%Y-%m-%d') AS inbound_flight_id,
    i.departureAirportFsCode AS inbound_departureAirportFsCode,
    i.arrivalAirportFsCode AS inbound_arrivalAirportFsCode,
    CAST(i.dep AS DATE) AS inbound_departureDate,
    strftime(i.dep, '%H:%M:%S') AS inbound_departureTime,
    hour(i.dep) AS inbound_departureHour,
    i.direction AS inbound_direction,
    CASE WHEN lower(i.carrier_name) IN ('aegean airlines', 'aer lingus', 'air europa', 'air italy', 'airbaltic',
      'anadolujet', 'atlasjet', 'blu-express', 'blue air', 'brussels airlines', 'condor', 'corendon', 'easyjet',
      'eurowings', 'flybaboo', 'flybe', 'helvetic', 'jet2', 'jetairfly', 'laudamotion', 'loganair', 'norwegian',
      'norwegian air shuttle', 'onur air', 'pegasus', 'ryanair', 'smartwings', 'thomas cook airlines',
      'tui airways', 'tuifly', 'vueling', 'wind-jet', 'wizz air', 'wizz air uk', 'wizzair', 'wow air')
      THEN 'Y' ELSE 'N' END AS inbound_is_lowcost,
    i.fare AS inbound_minFare,
    coalesce(CAST(round(o.fare) AS BIGINT) + CAST(round(i.fare) AS BIGINT), 0) AS min_total_fare,
    day(o.dep) AS o_day, day(i.dep) AS i_day
  FROM o JOIN i ON o.trip_id = i.trip_id AND o.arrivalAirportFsCode = i.departureAirportFsCode
)
SELECT * EXCLUDE (o_day, i_day, n_o, n_i),
  n_o AS outbound_flights_per_day,
  n_i AS inbound_flights_per_day,
  CASE WHEN n_o = 1 AND n_i = 1 THEN 'Y' ELSE 'N' END AS is_true_total_price
FROM (
  SELECT *,
    count(*) OVER (PARTITION BY trip_id, o_day, departureAirportFsCode, arrivalAirportFsCode) AS n_o,
    count(*) OVER (PARTITION BY trip_id, i_day, inbound_departureAirportFsCode, inbound_arrivalAirportFsCode) AS n_i
  FROM pairs
)
ORDER BY min_total_fare
