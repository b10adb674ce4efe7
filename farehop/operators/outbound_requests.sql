-- The outbound schedule request grid of the valid trips.
WITH t AS (
  SELECT trip_id,
    CASE WHEN regexp_full_match(outbound_date, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(outbound_date, '%Y-%m-%d') AS DATE) END AS od,
    CASE WHEN regexp_full_match(inbound_date, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(inbound_date, '%Y-%m-%d') AS DATE) END AS id,
    coalesce(homes, ['STN', 'LTN', 'LGW', 'LCY', 'LHR', 'SEN']) AS homes
  FROM trips
),
v AS (SELECT * FROM t WHERE od IS NOT NULL AND id IS NOT NULL),
oreq AS (
  SELECT trip_id, home, CAST(home_position AS INTEGER) AS home_position, CAST(hour AS INTEGER) AS hour,
    '/v1/json/from/' || home || '/departing/' || year(od) || '/' || month(od) || '/' || day(od) || '/' || hour AS request_path
  FROM (SELECT trip_id, od, unnest(homes) AS home, generate_subscripts(homes, 1) - 1 AS home_position FROM v) h,
    range(6, 24) r(hour)
)
SELECT * FROM oreq
