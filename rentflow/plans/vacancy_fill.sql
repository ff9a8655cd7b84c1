-- Share of ready units that estimated move-ins fill, per property and reporting month.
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
bpd AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM baseline_property_daily), props AS (SELECT DISTINCT PropertyKey FROM baseline_property_daily),
l AS (SELECT b.PropertyKey, p.month, sum(NewLeases) AS leases
      FROM bpd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend GROUP BY ALL),
j AS (SELECT pr.PropertyKey, p.month,
             CAST(round(CAST(coalesce(l.leases, 0) AS DECIMAL(20,0)) * 0.95) AS DOUBLE) AS m,
             b.AvailableUnits AS ready
      FROM props pr CROSS JOIN periods p
      LEFT JOIN l ON l.PropertyKey = pr.PropertyKey AND l.month = p.month
      LEFT JOIN bpd b ON b.PropertyKey = pr.PropertyKey AND b.d = p.pend)
SELECT PropertyKey, month, CASE WHEN ready >= 3 THEN least(1.0, m / (m + ready)) END AS vacancy_fill
FROM j
