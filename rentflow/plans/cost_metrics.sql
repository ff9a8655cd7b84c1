-- Spend per actual lead, visit and lease and per funnel click, per property and reporting month.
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
s AS (SELECT b.PropertyKey, p.month, sum(Spend) AS spend, sum(Clicks) AS clicks
      FROM bmd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend GROUP BY ALL),
a AS (SELECT b.PropertyKey, p.month, sum(Leads) AS leads, sum(Visits) AS visits, sum(NewLeases) AS leases
      FROM bpd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend GROUP BY ALL),
j AS (SELECT coalesce(s.PropertyKey, a.PropertyKey) AS PropertyKey, coalesce(s.month, a.month) AS month,
             coalesce(spend, 0) AS spend, coalesce(clicks, 0) AS clicks, coalesce(leads, 0) AS leads,
             coalesce(visits, 0) AS visits, coalesce(leases, 0) AS leases
      FROM s FULL JOIN a ON s.PropertyKey = a.PropertyKey AND s.month = a.month)
SELECT PropertyKey, month,
       CASE WHEN leads <> 0 THEN spend / leads END AS cost_per_lead,
       CASE WHEN visits <> 0 THEN spend / visits END AS cost_per_visit,
       CASE WHEN leases <> 0 THEN spend / leases END AS cost_per_lease,
       CASE WHEN clicks <> 0 THEN spend / clicks END AS cost_per_click
FROM j
