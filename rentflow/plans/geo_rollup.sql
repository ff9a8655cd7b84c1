-- Spend, leases and cost per lease at property, market, region and portfolio level per reporting month.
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
s AS (SELECT b.PropertyKey, p.month, sum(Spend) AS spend FROM bmd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend GROUP BY ALL),
l AS (SELECT b.PropertyKey, p.month, sum(NewLeases) AS leases FROM bpd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend GROUP BY ALL),
pp AS (SELECT coalesce(s.PropertyKey, l.PropertyKey) AS pk, coalesce(s.month, l.month) AS month,
              coalesce(spend, 0) AS spend, coalesce(leases, 0) AS leases
       FROM s FULL JOIN l ON s.PropertyKey = l.PropertyKey AND s.month = l.month),
j AS (SELECT pp.*, pr.PropertyKey AS known, pr.MarketKey, pr.RegionKey FROM pp LEFT JOIN properties pr ON pr.PropertyKey = pp.pk),
u AS (
  SELECT 'PROPERTY' AS level, CAST(known AS BIGINT) AS geo_key, month, sum(spend) AS spend, sum(leases) AS leases FROM j WHERE known IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'MARKET', CAST(MarketKey AS BIGINT), month, sum(spend), sum(leases) FROM j WHERE known IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'REGION', CAST(RegionKey AS BIGINT), month, sum(spend), sum(leases) FROM j WHERE known IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'PORTFOLIO', NULL, month, sum(spend), sum(leases) FROM j GROUP BY ALL)
SELECT level, geo_key, month, spend, leases, CASE WHEN leases <> 0 THEN spend / leases END AS cost_per_lease FROM u
