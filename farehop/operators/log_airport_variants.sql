-- Airport codes whose enriched records differ across logged legs.
WITH r AS (
  SELECT DISTINCT fs, name, lat, lon FROM (
    SELECT departureAirportFsCode AS fs, departure_name AS name, departure_latitude AS lat, departure_longitude AS lon FROM leg_log
    UNION ALL
    SELECT arrivalAirportFsCode, arrival_name, arrival_latitude, arrival_longitude FROM leg_log
  )
)
SELECT fs, count(*) AS variants, list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names
FROM r GROUP BY fs HAVING count(*) > 1
