-- For each calendar date, the operations rows of the latest loaded date on or before it.
WITH d AS (SELECT DISTINCT CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS date FROM baseline_property_daily),
t AS (SELECT CAST(g.x AS DATE) AS target_date FROM (SELECT min(date) AS lo, max(date) AS hi FROM d),
        generate_series(CAST(lo AS TIMESTAMP), CAST(hi + 7 AS TIMESTAMP), INTERVAL 1 DAY) AS g(x)),
m AS (SELECT t.target_date, max(d.date) AS src FROM t JOIN d ON d.date <= t.target_date GROUP BY ALL)
SELECT m.target_date, b.DateKey, b.PropertyKey, b.OccupiedUnits
FROM m JOIN baseline_property_daily b ON b.DateKey = CAST(strftime(m.src, '%Y%m%d') AS INTEGER)
