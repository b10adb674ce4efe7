-- Per trip, the first appendix record of each airline code.
WITH t AS (
  SELECT trip_id,
    CASE WHEN regexp_full_match(outbound_date, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(outbound_date, '%Y-%m-%d') AS DATE) END AS od,
    CASE WHEN regexp_full_match(inbound_date, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(inbound_date, '%Y-%m-%d') AS DATE) END AS id,
    coalesce(homes, ['STN', 'LTN', 'LGW', 'LCY', 'LHR', 'SEN']) AS homes
  FROM trips
),
v AS (SELECT * FROM t WHERE od IS NOT NULL AND id IS NOT NULL),
ls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY trip_id, request_path) AS fetch_count,
      row_number() OVER (PARTITION BY trip_id, request_path ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM schedule_responses) WHERE rn = 1
),
lf AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY trip_id, request_path) AS fetch_count,
      row_number() OVER (PARTITION BY trip_id, request_path ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM fare_responses) WHERE rn = 1
),
oreq AS (
  SELECT trip_id, home, CAST(home_position AS INTEGER) AS home_position, CAST(hour AS INTEGER) AS hour,
    '/v1/json/from/' || home || '/departing/' || year(od) || '/' || month(od) || '/' || day(od) || '/' || hour AS request_path
  FROM (SELECT trip_id, od, unnest(homes) AS home, generate_subscripts(homes, 1) - 1 AS home_position FROM v) h,
    range(6, 24) r(hour)
),
oans AS (
  SELECT *, jb IS NOT NULL AS is_object, coalesce(json_type(jb, '$.scheduledFlights') = 'ARRAY', false) AS has_flights
  FROM (
    SELECT q.*, ls.response_id, ls.fetch_count,
      CASE WHEN json_valid(ls.body) THEN CASE WHEN json_type(ls.body) = 'OBJECT' THEN ls.body END END AS jb
    FROM oreq q LEFT JOIN ls USING (trip_id, request_path))
),
oscan AS (
  SELECT trip_id, home, home_position, hour, e->>'carrierFsCode' AS carrierFsCode, e->>'flightNumber' AS flightNumber,
    e->>'departureAirportFsCode' AS departureAirportFsCode, e->>'arrivalAirportFsCode' AS arrivalAirportFsCode,
    CASE WHEN regexp_full_match(e->>'departureTime', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_strptime(e->>'departureTime', '%Y-%m-%dT%H:%M:%S.%g') END AS departureTime,
    CASE WHEN regexp_full_match(e->>'arrivalTime', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_strptime(e->>'arrivalTime', '%Y-%m-%dT%H:%M:%S.%g') END AS arrivalTime,
    CAST(e->>'stops' AS BIGINT) AS stops, e->>'arrivalTerminal' AS arrivalTerminal
  FROM (SELECT *, unnest(json_extract(jb, '$.scheduledFlights[*]')) AS e FROM oans WHERE has_flights)
),
dests AS (SELECT trip_id, arrivalAirportFsCode AS destination, count(*) AS leg_count FROM oscan GROUP BY ALL),
ireq AS (
  SELECT d.trip_id, d.destination, h.home, CAST(h.home_position AS INTEGER) AS home_position,
    '/v1/json/from/' || d.destination || '/to/' || h.home || '/departing/' || year(h.id) || '/' || month(h.id) || '/' || day(h.id) AS request_path
  FROM dests d JOIN (SELECT trip_id, id, unnest(homes) AS home, generate_subscripts(homes, 1) - 1 AS home_position FROM v) h
    USING (trip_id)
),
ians AS (
  SELECT *, jb IS NOT NULL AS is_object, coalesce(json_type(jb, '$.scheduledFlights') = 'ARRAY', false) AS has_flights
  FROM (
    SELECT q.*, ls.response_id, ls.fetch_count,
      CASE WHEN json_valid(ls.body) THEN CASE WHEN json_type(ls.body) = 'OBJECT' THEN ls.body END END AS jb
    FROM ireq q LEFT JOIN ls USING (trip_id, request_path))
),
iscan AS (
  SELECT trip_id, destination, home, home_position, e->>'carrierFsCode' AS carrierFsCode, e->>'flightNumber' AS flightNumber,
    e->>'departureAirportFsCode' AS departureAirportFsCode, e->>'arrivalAirportFsCode' AS arrivalAirportFsCode,
    CASE WHEN regexp_full_match(e->>'departureTime', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_strptime(e->>'departureTime', '%Y-%m-%dT%H:%M:%S.%g') END AS departureTime,
    CASE WHEN regexp_full_match(e->>'arrivalTime', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_strptime(e->>'arrivalTime', '%Y-%m-%dT%H:%M:%S.%g') END AS arrivalTime,
    CAST(e->>'stops' AS BIGINT) AS stops, e->>'arrivalTerminal' AS arrivalTerminal
  FROM (SELECT *, unnest(json_extract(jb, '$.scheduledFlights[*]')) AS e FROM ians WHERE has_flights)
),
airlines_recs AS (
  SELECT trip_id, phase, dest, home_position, hour, pos, rec FROM (
    SELECT trip_id, 0 AS phase, NULL::VARCHAR AS dest, home_position, hour,
      unnest(json_extract(jb, '$.appendix.airlines[*]')) AS rec,
      generate_subscripts(json_extract(jb, '$.appendix.airlines[*]'), 1) AS pos
    FROM oans WHERE is_object
    UNION ALL
    SELECT trip_id, 1, destination, home_position, NULL::INTEGER,
      unnest(json_extract(jb, '$.appendix.airlines[*]')),
      generate_subscripts(json_extract(jb, '$.appendix.airlines[*]'), 1)
    FROM ians WHERE is_object
  ) WHERE rec->>'fs' IS NOT NULL
),
airline_dim AS (
  SELECT trip_id, rec->>'fs' AS fs, rec->>'name' AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, rec->>'fs' ORDER BY phase, dest NULLS FIRST, home_position, hour NULLS FIRST, pos) AS rn
        FROM airlines_recs) WHERE rn = 1
)
SELECT * FROM airline_dim
