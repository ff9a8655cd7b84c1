-- Forward-coverage signal per property and reporting month, with vacancy fill.
WITH span AS (
  SELECT CAST(strptime(CAST(min(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS lo,
         CAST(strptime(CAST(max(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS hi
  FROM baseline_property_daily),
periods AS (
  SELECT CAST(g.m AS DATE) AS month, greatest(CAST(g.m AS DATE), lo) AS pstart, least(last_day(CAST(g.m AS DATE)), hi) AS pend
  FROM span, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)),
bmd AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM baseline_marketing_daily),
bpd AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM baseline_property_daily),
l AS (SELECT b.PropertyKey, p.month, sum(NewLeases) AS leases FROM bpd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend GROUP BY ALL),
s AS (SELECT s.PropertyKey, p.month, s.AvailableUnits AS ready,
             CASE WHEN s.LeaseExpirations_Next60D <> 0 THEN CAST(s.ScheduledMoveIns_Next60D AS DOUBLE) / CAST(s.LeaseExpirations_Next60D AS DOUBLE) END AS coverage
      FROM bpd s JOIN periods p ON s.d = p.pend),
j AS (SELECT s.*, CAST(round(CAST(coalesce(l.leases, 0) AS DECIMAL(20,0)) * 0.95) AS DOUBLE) AS m
      FROM s LEFT JOIN l ON l.PropertyKey = s.PropertyKey AND l.month = s.month)
SELECT PropertyKey, month, coverage,
       CASE WHEN coverage < 0.85 THEN 'RISK' WHEN coverage < 1.0 THEN 'WATCH' ELSE 'OK' END AS signal,
       CASE WHEN ready >= 3 THEN least(1.0, m / (m + ready)) END AS vacancy_fill
FROM j WHERE coverage IS NOT NULL
