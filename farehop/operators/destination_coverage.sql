-- Outbound and inbound legs per trip and destination.
SELECT trip_id,
  CASE WHEN direction = 'outbound' THEN arrivalAirportFsCode ELSE departureAirportFsCode END AS destination,
  count(*) FILTER (WHERE direction = 'outbound') AS outbound_legs,
  count(*) FILTER (WHERE direction = 'inbound') AS inbound_legs,
  count(*) FILTER (WHERE direction = 'outbound') > 0 AND count(*) FILTER (WHERE direction = 'inbound') > 0 AS both_ways
FROM leg_log WHERE direction IN ('outbound', 'inbound')
GROUP BY ALL
