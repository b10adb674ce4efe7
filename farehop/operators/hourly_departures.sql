-- Legs and distinct flights per departure airport, direction and hour.
WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(departureTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
    THEN try_strptime(departureTime, '%Y-%m-%dT%H:%M:%S.%g') END AS dep
  FROM leg_log
)
SELECT departureAirportFsCode, direction, CAST(hour(dep) AS INTEGER) AS hour, count(*) AS legs,
  count(DISTINCT (carrierFsCode, flightNumber, CAST(dep AS DATE))) AS distinct_flights
FROM l WHERE dep IS NOT NULL GROUP BY ALL
