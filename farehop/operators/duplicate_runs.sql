-- Trips whose log holds legs appended more than once.
WITH legs AS (
  SELECT trip_id, direction, carrierFsCode, flightNumber, departureAirportFsCode, arrivalAirportFsCode, departureTime,
    count(*) AS n,
    min(CASE WHEN regexp_full_match(fetchedAt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN try_strptime(fetchedAt, '%Y-%m-%d %H:%M:%S') END) AS f1,
    max(CASE WHEN regexp_full_match(fetchedAt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN try_strptime(fetchedAt, '%Y-%m-%d %H:%M:%S') END) AS f2
  FROM leg_log GROUP BY ALL
)
SELECT trip_id, CAST(sum(n) AS BIGINT) AS legs, count(*) AS distinct_legs,
  count(*) FILTER (WHERE n > 1) AS repeated_legs, min(f1) AS first_fetch, max(f2) AS last_fetch
FROM legs GROUP BY trip_id HAVING count(*) FILTER (WHERE n > 1) > 0
