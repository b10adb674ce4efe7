-- Trips with typed dates, default homes, validity and the reason for invalid ones.
WITH t AS (
  SELECT trip_id,
    CASE WHEN regexp_full_match(outbound_date, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(outbound_date, '%Y-%m-%d') AS DATE) END AS od,
    CASE WHEN regexp_full_match(inbound_date, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(inbound_date, '%Y-%m-%d') AS DATE) END AS id,
    coalesce(homes, ['STN', 'LTN', 'LGW', 'LCY', 'LHR', 'SEN']) AS homes
  FROM trips
)
SELECT trip_id, CASE WHEN od IS NOT NULL AND id IS NOT NULL THEN od END AS outbound_day,
  CASE WHEN od IS NOT NULL AND id IS NOT NULL THEN id END AS inbound_day, homes,
  od IS NOT NULL AND id IS NOT NULL AS valid,
  CASE WHEN od IS NULL THEN 'bad_outbound' WHEN id IS NULL THEN 'bad_inbound' END AS reason
FROM t
