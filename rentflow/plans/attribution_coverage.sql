-- Share of new leases attributed per property and calendar month, with its band status.
WITH m AS (SELECT PropertyKey, CAST(date_trunc('month', strptime(CAST(DateKey AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
                  sum(NewLeases) AS leases, sum(AttributedNewLeases) AS attributed
           FROM baseline_property_daily GROUP BY ALL),
c AS (SELECT *, CASE WHEN leases <> 0 THEN attributed / leases END AS coverage FROM m)
SELECT PropertyKey, month, leases, attributed, coverage,
       CASE WHEN coverage IS NULL THEN NULL WHEN coverage < 0.60 THEN 'LOW' WHEN coverage > 0.80 THEN 'HIGH' ELSE 'OK' END AS status
FROM c
