-- Logged legs that fail a check against their trip, with the first failing reason.
WITH t AS (
  SELECT trip_id,
    CASE WHEN regexp_full_match(outbound_date, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(outbound_date, '%Y-%m-%d') AS DATE) END AS od,
    CASE WHEN regexp_full_match(inbound_date, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(inbound_date, '%Y-%m-%d') AS DATE) END AS id,
    coalesce(homes, ['STN', 'LTN', 'LGW', 'LCY', 'LHR', 'SEN']) AS homes
  FROM trips
),
l AS (
  SELECT leg_log.*, t.trip_id AS known, t.od, t.id, t.homes,
    CASE WHEN regexp_full_match(departureTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_strptime(departureTime, '%Y-%m-%dT%H:%M:%S.%g') END AS dep
  FROM leg_log LEFT JOIN t USING (trip_id)
)
SELECT trip_id, direction, departureAirportFsCode, arrivalAirportFsCode, departureTime,
  CASE WHEN known IS NULL THEN 'unknown_trip'
       WHEN od IS NULL OR id IS NULL THEN 'invalid_trip'
       WHEN dep IS NULL THEN 'bad_time'
       WHEN (direction = 'outbound' AND CAST(dep AS DATE) <> od) OR (direction = 'inbound' AND CAST(dep AS DATE) <> id) THEN 'wrong_date'
       WHEN (direction = 'outbound' AND NOT list_contains(homes, departureAirportFsCode))
         OR (direction = 'inbound' AND NOT list_contains(homes, arrivalAirportFsCode)) THEN 'foreign_home'
  END AS reason
FROM l WHERE reason IS NOT NULL
