-- Fare statistics per route and departure date.
WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(departureTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_strptime(departureTime, '%Y-%m-%dT%H:%M:%S.%g') END AS dep,
    CASE WHEN isnan(try_cast(minFare AS DOUBLE)) THEN NULL ELSE try_cast(minFare AS DOUBLE) END AS fare
  FROM leg_log
)
SELECT departureAirportFsCode, arrivalAirportFsCode, CAST(dep AS DATE) AS departure_date, count(*) AS legs,
  count(fare) AS priced, min(fare) AS min_fare, avg(fare) AS avg_fare, max(fare) AS max_fare
FROM l WHERE dep IS NOT NULL GROUP BY ALL
