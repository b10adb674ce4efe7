-- Legs sold under codeshare or operated by another carrier.
SELECT trip_id, carrierFsCode, flightNumber, isCodeshare, isWetlease, wetleaseOperatorFsCode AS operator,
  CAST(coalesce(len(codeshares), 0) AS INTEGER) AS codeshare_count
FROM leg_log
WHERE coalesce(isCodeshare, false) OR coalesce(isWetlease, false) OR coalesce(len(codeshares), 0) > 0
