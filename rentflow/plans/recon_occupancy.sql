-- Operations rows per date whose reported occupancy is off the baseline by more than one point.
WITH o AS (
  SELECT run_date, CAST(trim(PropertyID) AS BIGINT) AS PropertyKey,
         CAST(strftime(CAST(try_strptime(AsOfDate, '%m/%d/%Y') AS DATE), '%Y%m%d') AS INTEGER) AS DateKey,
         CAST(trim(OccupancyPct) AS DOUBLE) AS pct
  FROM ops_snapshots
  WHERE regexp_matches(trim(PropertyID), '^[0-9]+$') AND regexp_matches(AsOfDate, '^\d{2}/\d{2}/\d{4}$')
    AND regexp_matches(trim(OccupancyPct), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'))
SELECT o.run_date, count(*) AS rows FROM o
JOIN baseline_property_daily b ON b.PropertyKey = o.PropertyKey AND b.DateKey = o.DateKey
WHERE b.OccupiedUnits + b.VacantUnits <> 0
  AND abs(o.pct - b.OccupiedUnits / (b.OccupiedUnits + b.VacantUnits)) > 0.01
GROUP BY ALL
