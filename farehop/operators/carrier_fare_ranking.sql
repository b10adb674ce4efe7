-- Carriers ranked by average fare, with the low-cost flag of their usual name.
WITH p AS (
  SELECT carrierFsCode, carrier_name,
    CASE WHEN isnan(try_cast(minFare AS DOUBLE)) THEN NULL ELSE try_cast(minFare AS DOUBLE) END AS fare
  FROM leg_log
),
priced AS (SELECT * FROM p WHERE fare IS NOT NULL),
name_counts AS (
  SELECT carrierFsCode, carrier_name, count(*) AS c FROM priced WHERE carrier_name IS NOT NULL GROUP BY ALL
),
names AS (
  SELECT carrierFsCode, carrier_name FROM (
    SELECT *, row_number() OVER (PARTITION BY carrierFsCode ORDER BY c DESC, carrier_name) AS rn FROM name_counts
  ) WHERE rn = 1
),
g AS (SELECT carrierFsCode, count(*) AS priced_legs, avg(fare) AS avg_fare FROM priced GROUP BY ALL)
SELECT g.carrierFsCode, priced_legs, avg_fare,
  CASE WHEN lower(names.carrier_name) IN ('aegean airlines', 'aer lingus', 'air europa', 'air italy', 'airbaltic',
    'anadolujet', 'atlasjet', 'blu-express', 'blue air', 'brussels airlines', 'condor', 'corendon', 'easyjet',
    'eurowings', 'flybaboo', 'flybe', 'helvetic', 'jet2', 'jetairfly', 'laudamotion', 'loganair', 'norwegian',
    'norwegian air shuttle', 'onur air', 'pegasus', 'ryanair', 'smartwings', 'thomas cook airlines',
    'tui airways', 'tuifly', 'vueling', 'wind-jet', 'wizz air', 'wizz air uk', 'wizzair', 'wow air')
    THEN 'Y' ELSE 'N' END AS is_lowcost,
  CAST(rank() OVER (ORDER BY avg_fare) AS INTEGER) AS fare_rank
FROM g LEFT JOIN names USING (carrierFsCode)
