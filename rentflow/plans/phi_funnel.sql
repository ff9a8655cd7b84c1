-- Portfolio-health marketing-funnel pillar per property and reporting month.
WITH span AS (
  SELECT CAST(strptime(CAST(min(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS lo,
         CAST(strptime(CAST(max(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS hi
  FROM baseline_property_daily),
periods AS (
  SELECT CAST(g.m AS DATE) AS month, greatest(CAST(g.m AS DATE), lo) AS pstart, least(last_day(CAST(g.m AS DATE)), hi) AS pend
  FROM span, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)),
bmd AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM baseline_marketing_daily),
bpd AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM baseline_property_daily),
m AS (SELECT b.PropertyKey, p.month, sum(Spend) AS spend, sum(Leases) AS fl, sum(Visits) AS fv
      FROM bmd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend GROUP BY ALL),
a AS (SELECT b.PropertyKey, p.month, sum(NewLeases) AS nl, sum(Leads) AS ld
      FROM bpd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend GROUP BY ALL),
j AS (SELECT coalesce(m.PropertyKey, a.PropertyKey) AS PropertyKey, coalesce(m.month, a.month) AS month,
             m.spend, m.fl, m.fv, a.nl, a.ld
      FROM m FULL JOIN a ON m.PropertyKey = a.PropertyKey AND m.month = a.month),
r AS (SELECT *, CASE WHEN ld <> 0 THEN nl / ld END AS l2l, CASE WHEN fl <> 0 THEN CAST(spend AS DOUBLE) / fl END AS cpl,
             CASE WHEN fv <> 0 THEN CAST(spend AS DOUBLE) / fv END AS cpv FROM j)
SELECT PropertyKey, month,
  CASE WHEN l2l IS NOT NULL AND cpl IS NOT NULL THEN
      0.25 * least(100, greatest(0, (l2l - 0.03) / 0.12 * 100))
    + 0.25 * (100 - least(100, greatest(0, (cpl - 150) / 1850 * 100)))
    + 0.20 * least(100, greatest(0, fl / 2000 * 100))
    + 0.15 * (100 - least(100, greatest(0, (coalesce(cpv, 0) - 5) / 45 * 100)))
    + 0.15 * least(100, greatest(0, (fv - 1000) / 49000 * 100)) END AS pillar
FROM r
