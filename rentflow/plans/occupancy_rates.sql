-- Occupancy and vacancy over occupied plus vacant units at each reporting month's end.
WITH span AS (
  SELECT CAST(strptime(CAST(min(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS lo,
         CAST(strptime(CAST(max(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS hi
  FROM baseline_property_daily),
periods AS (
  SELECT CAST(g.m AS DATE) AS month,
         greatest(CAST(g.m AS DATE), lo) AS pstart,
         least(last_day(CAST(g.m AS DATE)), hi) AS pend
  FROM span, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
                             CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)),
bmd AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM baseline_marketing_daily),
bpd AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM baseline_property_daily), props AS (SELECT DISTINCT PropertyKey FROM baseline_property_daily)
SELECT pr.PropertyKey, p.month,
       CASE WHEN b.OccupiedUnits + b.VacantUnits <> 0 THEN b.OccupiedUnits / (b.OccupiedUnits + b.VacantUnits) END AS occupancy,
       CASE WHEN b.OccupiedUnits + b.VacantUnits <> 0 THEN b.VacantUnits / (b.OccupiedUnits + b.VacantUnits) END AS vacancy
FROM props pr CROSS JOIN periods p
LEFT JOIN bpd b ON b.PropertyKey = pr.PropertyKey AND b.d = p.pend
