-- Gate checks per business date before publishing the baseline.
WITH d AS (SELECT DateKey, count(*) FILTER (WHERE AttributedNewLeases > NewLeases) AS attr,
                  count(*) FILTER (WHERE abs(MoveIns - NewLeases) > 0.05 * NewLeases) AS gap, count(*) AS props
           FROM baseline_property_daily GROUP BY ALL),
n AS (SELECT CAST(strftime(CAST(TouchTime AS DATE), '%Y%m%d') AS INTEGER) AS DateKey, count(*) AS nolease
      FROM journey_touches WHERE Converted = 1 AND LeaseDate IS NULL GROUP BY ALL)
SELECT d.DateKey, 'ATTR_OVER_ACTUAL' AS "check", attr AS rows, CASE WHEN attr > 0 THEN 'BLOCK' ELSE 'PASS' END AS status FROM d
UNION ALL
SELECT d.DateKey, 'CONVERTED_NO_LEASE_DATE', coalesce(n.nolease, 0), CASE WHEN coalesce(n.nolease, 0) > 0 THEN 'BLOCK' ELSE 'PASS' END
FROM d LEFT JOIN n ON n.DateKey = d.DateKey
UNION ALL
SELECT d.DateKey, 'MOVEIN_LEASE_GAP', gap, CASE WHEN gap > 0.10 * props THEN 'WARN' ELSE 'PASS' END FROM d
