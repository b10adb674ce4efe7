-- Legs held by one of the two logs only, with the number of their rows there.
WITH counted AS (
    SELECT trip_id, direction, carrierFsCode, flightNumber, departureAirportFsCode, arrivalAirportFsCode, departureTime,
           held_by, count(*) AS appended
    FROM (
        SELECT trip_id, direction, carrierFsCode, flightNumber, departureAirportFsCode, arrivalAirportFsCode, departureTime,
               'leg_log' AS held_by
        FROM leg_log
        UNION ALL
        SELECT trip_id, direction, carrierFsCode, flightNumber, departureAirportFsCode, arrivalAirportFsCode, departureTime,
               'run_log' AS held_by
        FROM run_log
    )
    GROUP BY ALL
)
SELECT *
FROM counted
QUALIFY count(*) OVER (
    PARTITION BY trip_id, direction, carrierFsCode, flightNumber, departureAirportFsCode, arrivalAirportFsCode, departureTime
) = 1
