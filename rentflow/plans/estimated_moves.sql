-- Move-ins and move-outs estimated from leases with the fixed rule, per property and reporting month.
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
bpd AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM baseline_property_daily),
l AS (SELECT b.PropertyKey, p.month, sum(NewLeases) AS leases
      FROM bpd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend GROUP BY ALL),
m AS (SELECT *, CAST(round(CAST(leases AS DECIMAL(20,0)) * 0.95) AS BIGINT) AS move_ins FROM l)
SELECT PropertyKey, month, move_ins,
       CAST(round(CAST(move_ins AS DECIMAL(20,0))
                  * (0.92 + CAST((PropertyKey * 37) % 51 AS DECIMAL(10,4)) / 1000)) AS BIGINT) AS move_outs
FROM m
