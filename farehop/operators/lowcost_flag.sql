-- Low-cost flag of every logged leg: exact match of the lower-cased carrier name.
SELECT trip_id, carrierFsCode, carrier_name,
  CASE WHEN lower(carrier_name) IN ('aegean airlines', 'aer lingus', 'air europa', 'air italy', 'airbaltic',
    'anadolujet', 'atlasjet', 'blu-express', 'blue air', 'brussels airlines', 'condor', 'corendon', 'easyjet',
    'eurowings', 'flybaboo', 'flybe', 'helvetic', 'jet2', 'jetairfly', 'laudamotion', 'loganair', 'norwegian',
    'norwegian air shuttle', 'onur air', 'pegasus', 'ryanair', 'smartwings', 'thomas cook airlines',
    'tui airways', 'tuifly', 'vueling', 'wind-jet', 'wizz air', 'wizz air uk', 'wizzair', 'wow air')
    THEN 'Y' ELSE 'N' END AS is_lowcost
FROM leg_log
