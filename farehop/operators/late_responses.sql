-- Fetches landed on or after the date they ask about, or asking about no readable date.
WITH r AS (
  SELECT 'schedule' AS kind, response_id, trip_id, request_path, fetched_at,
    regexp_replace(regexp_extract(request_path, '/departing/(\d+/\d+/\d+)', 1), '/', '-', 'g') AS txt
  FROM schedule_responses
  UNION ALL
  SELECT 'fare', response_id, trip_id, request_path, fetched_at, regexp_extract(request_path, '(\d{4}-\d{2}-\d{2})$', 1)
  FROM fare_responses
),
d AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(txt, '%Y-%m-%d') AS DATE) END AS asked_date
  FROM r
)
SELECT kind, response_id, trip_id, request_path, asked_date,
  CAST(date_diff('day', asked_date, CAST(fetched_at AS DATE)) AS INTEGER) AS days_late
FROM d WHERE asked_date IS NULL OR CAST(fetched_at AS DATE) >= asked_date
