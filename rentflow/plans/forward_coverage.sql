-- Expirations in the month and 60-day forward coverage at month end, per property.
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
e AS (SELECT b.PropertyKey, p.month, sum(LeaseExpirations) AS expirations
      FROM bpd b JOIN periods p ON b.d BETWEEN p.pstart AND p.pend GROUP BY ALL)
SELECT pr.PropertyKey, p.month, e.expirations,
       b.LeaseExpirations_Next60D AS expiring_60d, b.ScheduledMoveIns_Next60D AS scheduled_60d,
       CASE WHEN b.LeaseExpirations_Next60D <> 0
            THEN CAST(b.ScheduledMoveIns_Next60D AS DOUBLE) / CAST(b.LeaseExpirations_Next60D AS DOUBLE) END AS coverage
FROM props pr CROSS JOIN periods p
LEFT JOIN e ON e.PropertyKey = pr.PropertyKey AND e.month = p.month
LEFT JOIN bpd b ON b.PropertyKey = pr.PropertyKey AND b.d = p.pend
