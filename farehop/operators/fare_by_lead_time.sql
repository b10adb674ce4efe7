-- Average and median fare by days between fetch and departure, per direction.
WITH l AS (
  SELECT direction,
    CASE WHEN regexp_full_match(departureTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_strptime(departureTime, '%Y-%m-%dT%H:%M:%S.%g') END AS dep,
    CASE WHEN regexp_full_match(fetchedAt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN try_strptime(fetchedAt, '%Y-%m-%d %H:%M:%S') END AS ft,
    CASE WHEN isnan(try_cast(minFare AS DOUBLE)) THEN NULL ELSE try_cast(minFare AS DOUBLE) END AS fare
  FROM leg_log
)
SELECT direction, CAST(date_diff('day', CAST(ft AS DATE), CAST(dep AS DATE)) AS INTEGER) AS lead_days,
  count(*) AS legs, avg(fare) AS avg_fare, median(fare) AS median_fare
FROM l WHERE dep IS NOT NULL AND ft IS NOT NULL AND fare IS NOT NULL GROUP BY ALL
