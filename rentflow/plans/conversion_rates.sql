-- Funnel conversion rates per property and reporting month.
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
v AS (SELECT b.PropertyKey, p.month, sum(Impressions) AS i, sum(Clicks) AS c, sum(Visits) AS v,
             sum(Leads) AS l, sum(Leases) AS s
      FROM bmd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend GROUP BY ALL)
SELECT PropertyKey, month,
       CASE WHEN i <> 0 THEN c / i END AS ctr, CASE WHEN c <> 0 THEN v / c END AS click_to_visit,
       CASE WHEN v <> 0 THEN l / v END AS visit_to_lead, CASE WHEN l <> 0 THEN s / l END AS lead_to_lease
FROM v
