-- Carrier share per home airport and departure month, exact copies counted once.
WITH d AS (SELECT DISTINCT * FROM leg_log),
l AS (
  SELECT CASE WHEN direction = 'outbound' THEN departureAirportFsCode ELSE arrivalAirportFsCode END AS home,
    CAST(date_trunc('month', try_strptime(departureTime, '%Y-%m-%dT%H:%M:%S.%g')) AS DATE) AS month,
    carrierFsCode, carrier_name
  FROM d
  WHERE direction IN ('outbound', 'inbound')
    AND regexp_full_match(departureTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
    AND try_strptime(departureTime, '%Y-%m-%dT%H:%M:%S.%g') IS NOT NULL
),
names AS (
  SELECT home, month, carrierFsCode, carrier_name, count(*) AS c FROM l WHERE carrier_name IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT home, month, carrierFsCode, carrier_name FROM (
    SELECT *, row_number() OVER (PARTITION BY home, month, carrierFsCode ORDER BY c DESC, carrier_name) AS rn FROM names
  ) WHERE rn = 1
),
g AS (SELECT home, month, carrierFsCode, count(*) AS legs FROM l GROUP BY ALL)
SELECT g.home, g.month, g.carrierFsCode, best.carrier_name, g.legs,
  g.legs / sum(g.legs) OVER (PARTITION BY g.home, g.month) AS share
FROM g LEFT JOIN best USING (home, month, carrierFsCode)
