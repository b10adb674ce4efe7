-- Unpriced legs per trip and direction.
WITH l AS (
  SELECT *, CASE WHEN isnan(try_cast(minFare AS DOUBLE)) THEN NULL ELSE try_cast(minFare AS DOUBLE) END AS fare
  FROM leg_log
)
SELECT trip_id, direction, count(*) AS legs, count(*) FILTER (WHERE fare IS NULL) AS unpriced,
  unpriced / legs AS unpriced_share
FROM l GROUP BY ALL
