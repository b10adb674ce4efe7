-- Legs eligible as evening outbound legs and as evening return legs.
WITH legs AS (
  SELECT *, CASE WHEN regexp_full_match(departureTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
    THEN try_strptime(departureTime, '%Y-%m-%dT%H:%M:%S.%g') END AS dep
  FROM leg_log
)
SELECT trip_id, 'outbound' AS side, departureAirportFsCode, arrivalAirportFsCode, departureTime FROM legs
WHERE dep IS NOT NULL AND direction = 'outbound' AND hour(dep) BETWEEN 17 AND 21
UNION ALL
SELECT trip_id, 'return', departureAirportFsCode, arrivalAirportFsCode, departureTime FROM legs
WHERE dep IS NOT NULL AND hour(dep) BETWEEN 16 AND 22
