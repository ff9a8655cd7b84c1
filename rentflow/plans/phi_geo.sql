-- Portfolio-health geographic-marketing pillar per property and reporting month.
WITH span AS (
  SELECT CAST(strptime(CAST(min(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS lo,
         CAST(strptime(CAST(max(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS hi
  FROM baseline_property_daily),
periods AS (
  SELECT CAST(g.m AS DATE) AS month, greatest(CAST(g.m AS DATE), lo) AS pstart, least(last_day(CAST(g.m AS DATE)), hi) AS pend
  FROM span, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)),
bmd AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM baseline_marketing_daily),
bpd AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM baseline_property_daily),
s AS (SELECT b.PropertyKey, p.month, sum(Spend) AS spend FROM bmd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend GROUP BY ALL),
l AS (SELECT b.PropertyKey, p.month, sum(NewLeases) AS leases, sum(Leads) AS leads FROM bpd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend GROUP BY ALL),
g AS (SELECT pr.PropertyKey, p.month, coalesce(s.spend, 0) AS spend, coalesce(l.leases, 0) AS leases, coalesce(l.leads, 0) AS leads,
             pr.TotalUnits AS units, p.pend - p.pstart + 1 AS days
      FROM properties pr CROSS JOIN periods p
      LEFT JOIN s ON s.PropertyKey = pr.PropertyKey AND s.month = p.month
      LEFT JOIN l ON l.PropertyKey = pr.PropertyKey AND l.month = p.month),
r AS (SELECT *, CASE WHEN leases <> 0 THEN CAST(spend AS DOUBLE) / leases END AS cpl,
             CASE WHEN units <> 0 THEN leases / units * 30.0 / days END AS sell,
             CASE WHEN leads <> 0 THEN leases / leads END AS l2l FROM g)
SELECT PropertyKey, month,
  CASE WHEN cpl IS NOT NULL AND sell IS NOT NULL AND l2l IS NOT NULL THEN
      0.25 * (100 - least(100, greatest(0, (cpl - 150) / 1850 * 100)))
    + 0.20 * least(100, greatest(0, (sell - 0.02) / 0.48 * 100))
    + 0.20 * least(100, greatest(0, l2l / 0.15 * 100))
    + 0.20 * least(100, greatest(0, (leases - 200) / 3800 * 100))
    + 0.15 * CASE WHEN cpl <= 1200 THEN 100 ELSE 0 END END AS pillar
FROM r
