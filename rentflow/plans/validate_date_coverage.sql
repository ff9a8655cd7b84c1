-- Property-days missing from the daily baseline inside its date horizon.
WITH s AS (SELECT CAST(strptime(CAST(min(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS lo,
                  CAST(strptime(CAST(max(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS hi FROM baseline_property_daily),
d AS (SELECT CAST(strftime(CAST(g.x AS DATE), '%Y%m%d') AS INTEGER) AS DateKey
      FROM s, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(x)),
p AS (SELECT DISTINCT PropertyKey FROM baseline_property_daily)
SELECT p.PropertyKey, d.DateKey FROM p CROSS JOIN d
WHERE NOT EXISTS (SELECT 1 FROM baseline_property_daily b WHERE b.PropertyKey = p.PropertyKey AND b.DateKey = d.DateKey)
