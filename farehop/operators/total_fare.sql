-- Fare of every leg as a number, rounded half away from zero, and doubled as a pair total.
WITH l AS (
  SELECT trip_id, minFare,
    CASE WHEN isnan(try_cast(minFare AS DOUBLE)) THEN NULL ELSE try_cast(minFare AS DOUBLE) END AS fare
  FROM leg_log
)
SELECT trip_id, minFare, fare, CAST(round(fare) AS BIGINT) AS fare_int,
  coalesce(CAST(round(fare) AS BIGINT) * 2, 0) AS double_fare
FROM l
