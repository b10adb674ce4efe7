-- Flight id and destination map label of every leg with a parsable departure time.
WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(departureTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
    THEN try_strptime(departureTime, '%Y-%m-%dT%H:%M:%S.%g') END AS dep
  FROM leg_log
)
SELECT trip_id,
  carrierFsCode || flightNumber || ' ' || strftime(dep, '%Y-%m-%d') AS flight_id,
  regexp_replace(CAST(CAST(arrival_latitude AS DECIMAL(12,6)) AS VARCHAR), '\.?0+$', '') || ',' ||
    regexp_replace(CAST(CAST(arrival_longitude AS DECIMAL(12,6)) AS VARCHAR), '\.?0+$', '') ||
    ' (' || arrival_city || ')' AS arrival_city_lat_lon
FROM l WHERE dep IS NOT NULL
