-- Legs per route and the share flown by low-cost carriers.
SELECT departureAirportFsCode, arrivalAirportFsCode, count(*) AS legs,
  count(*) FILTER (WHERE lower(carrier_name) IN ('aegean airlines', 'aer lingus', 'air europa', 'air italy',
    'airbaltic', 'anadolujet', 'atlasjet', 'blu-express', 'blue air', 'brussels airlines', 'condor', 'corendon',
    'easyjet', 'eurowings', 'flybaboo', 'flybe', 'helvetic', 'jet2', 'jetairfly', 'laudamotion', 'loganair',
    'norwegian', 'norwegian air shuttle', 'onur air', 'pegasus', 'ryanair', 'smartwings', 'thomas cook airlines',
    'tui airways', 'tuifly', 'vueling', 'wind-jet', 'wizz air', 'wizz air uk', 'wizzair', 'wow air')) AS lowcost_legs,
  lowcost_legs / legs AS lowcost_share
FROM leg_log GROUP BY ALL
