-- One landed response per kind, trip and request path: the latest fetch, ties to the higher response id.
WITH r AS (
  SELECT 'schedule' AS kind, * FROM schedule_responses
  UNION ALL
  SELECT 'fare', * FROM fare_responses
)
SELECT kind, trip_id, request_path, response_id, fetched_at, status_code, body, fetch_count FROM (
  SELECT *, count(*) OVER (PARTITION BY kind, trip_id, request_path) AS fetch_count,
    row_number() OVER (PARTITION BY kind, trip_id, request_path ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM r
) WHERE rn = 1
