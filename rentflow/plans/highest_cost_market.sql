-- Per reporting month, the market with the highest cost per lease; ties go to the greatest name.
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
s AS (SELECT pr.MarketName, p.month, sum(Spend) AS spend FROM bmd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend
      JOIN properties pr ON pr.PropertyKey = b.PropertyKey GROUP BY ALL),
l AS (SELECT pr.MarketName, p.month, sum(NewLeases) AS leases FROM bpd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend
      JOIN properties pr ON pr.PropertyKey = b.PropertyKey GROUP BY ALL),
c AS (SELECT l.MarketName, l.month, coalesce(s.spend, 0) / l.leases AS cpl
      FROM l LEFT JOIN s ON s.MarketName = l.MarketName AND s.month = l.month WHERE l.leases > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY cpl DESC, MarketName DESC) AS rn FROM c)
SELECT month, MarketName AS market_name, cpl AS cost_per_lease FROM r WHERE rn = 1
