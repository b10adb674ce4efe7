-- Destinations whose cheapest round trip differs between two consecutive finished runs of a trip.
WITH legs AS (
  SELECT *,
    CASE WHEN regexp_full_match(departureTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
         THEN try_strptime(departureTime, '%Y-%m-%dT%H:%M:%S.%g') END AS dep,
    CASE WHEN regexp_full_match(arrivalTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
         THEN try_strptime(arrivalTime, '%Y-%m-%dT%H:%M:%S.%g') END AS arr,
    CASE WHEN isfinite(try_cast(minFare AS DOUBLE)) THEN CAST(round(try_cast(minFare AS DOUBLE)) AS BIGINT) END AS fare
  FROM run_log
),
offers AS (
  SELECT o.run_id, o.trip_id, o.arrivalAirportFsCode AS destination, min(o.fare + i.fare) AS total
  FROM legs o JOIN legs i ON o.run_id = i.run_id AND o.trip_id = i.trip_id
    AND o.arrivalAirportFsCode = i.departureAirportFsCode AND o.departureAirportFsCode = i.arrivalAirportFsCode
    AND i.dep > o.arr
  WHERE o.direction = 'outbound' AND hour(o.dep) BETWEEN 17 AND 21 AND i.direction = 'inbound' AND hour(i.dep) BETWEEN 16 AND 22
  GROUP BY ALL
),
steps AS (
  SELECT trip_id, run_id, lag(run_id) OVER (PARTITION BY trip_id ORDER BY started_at, run_id) AS previous_run_id
  FROM collection_runs WHERE finished_at IS NOT NULL
),
now AS (SELECT s.*, destination, total FROM steps s JOIN offers USING (run_id, trip_id)),
before AS (SELECT s.*, destination, total FROM steps s JOIN offers o ON o.run_id = s.previous_run_id AND o.trip_id = s.trip_id)
SELECT coalesce(n.run_id, b.run_id) AS run_id, coalesce(n.previous_run_id, b.previous_run_id) AS previous_run_id,
  coalesce(n.trip_id, b.trip_id) AS trip_id, coalesce(n.destination, b.destination) AS destination,
  b.total AS previous_total, n.total AS total, n.run_id IS NOT NULL AS available
FROM (SELECT * FROM now WHERE previous_run_id IS NOT NULL) n
FULL JOIN before b ON n.run_id = b.run_id AND n.destination = b.destination
WHERE b.total IS DISTINCT FROM n.total
