-- Days to absorb ready units at the trailing thirty-day move-in pace, capped at 180.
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
t AS (SELECT pr.PropertyKey, p.month, coalesce(sum(b.MoveIns), 0) AS mi
      FROM props pr CROSS JOIN periods p
      LEFT JOIN bpd b ON b.PropertyKey = pr.PropertyKey AND b.d BETWEEN p.pend - 29 AND p.pend
      GROUP BY ALL)
SELECT t.PropertyKey, t.month,
       CASE WHEN t.mi <> 0 AND s.AvailableUnits IS NOT NULL
            THEN least(180.0, s.AvailableUnits / (t.mi / 30.0)) END AS absorption_days
FROM t JOIN periods p ON p.month = t.month
LEFT JOIN bpd s ON s.PropertyKey = t.PropertyKey AND s.d = p.pend
