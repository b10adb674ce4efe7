-- Departure time of every leg split into date, time of day, hour and day of month.
WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(departureTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
    THEN try_strptime(departureTime, '%Y-%m-%dT%H:%M:%S.%g') END AS dep
  FROM leg_log
)
SELECT trip_id, departureTime, dep AS departure, CAST(dep AS DATE) AS departure_date,
  strftime(dep, '%H:%M:%S') AS departure_time, hour(dep) AS departure_hour, CAST(day(dep) AS INTEGER) AS day_of_month
FROM l
