-- New leases per property against the previous calendar month, with change and direction.
WITH m AS (
  SELECT PropertyKey, CAST(date_trunc('month', strptime(CAST(DateKey AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
         sum(NewLeases) AS leases
  FROM baseline_property_daily GROUP BY ALL),
f AS (SELECT min(month) AS first_month FROM m),
j AS (SELECT m.PropertyKey, m.month, m.leases,
             CASE WHEN m.month = f.first_month THEN NULL ELSE coalesce(pm.leases, 0) END AS prior
      FROM m CROSS JOIN f
      LEFT JOIN m pm ON pm.PropertyKey = m.PropertyKey AND pm.month = CAST(m.month - INTERVAL 1 MONTH AS DATE))
SELECT PropertyKey, month, leases, prior, leases - prior AS change,
       CASE WHEN prior <> 0 THEN (leases - prior) / prior END AS pct_change,
       CASE WHEN prior IS NULL THEN NULL WHEN leases > prior THEN 'UP' WHEN leases < prior THEN 'DOWN' ELSE 'FLAT' END AS direction
FROM j
