-- Behavioural fit, operational trust and fit score of each model; the best is recommended.
WITH e AS (
  SELECT ProspectKey, VendorKey, FunnelStageKey, TouchTime,
         CAST(LeaseDate - CAST(TouchTime AS DATE) AS INTEGER) AS days
  FROM journey_touches
  WHERE Converted = 1 AND LeaseDate IS NOT NULL AND LeaseDate - CAST(TouchTime AS DATE) BETWEEN 0 AND 7),
o AS (SELECT *, row_number() OVER (PARTITION BY ProspectKey ORDER BY TouchTime, VendorKey, FunnelStageKey) - 1 AS pos,
             count(*) OVER (PARTITION BY ProspectKey) AS n FROM e),
k AS (SELECT ProspectKey, VendorKey, days,
             CAST(CASE WHEN n <= 3 THEN pos + 1 WHEN pos = 0 THEN 1 WHEN pos = n // 2 THEN 2 ELSE 3 END AS INTEGER) AS t,
             CAST(least(n, 3) AS INTEGER) AS k
      FROM o WHERE n <= 3 OR pos = 0 OR pos = n // 2 OR pos = n - 1),
c AS (SELECT *,
        CASE WHEN t = 1 THEN 1.0 ELSE 0.0 END AS first_touch,
        CASE WHEN t = k THEN 1.0 ELSE 0.0 END AS last_touch,
        1.0 / k AS linear,
        exp(-0.1 * days) / sum(exp(-0.1 * days)) OVER (PARTITION BY ProspectKey) AS time_decay,
        CASE WHEN k = 1 THEN 1.0 WHEN k = 2 THEN 0.5 WHEN t = 1 OR t = k THEN 0.4 ELSE 0.2 / (k - 2) END AS u_shape,
        CASE WHEN k = 1 THEN 1.0 WHEN k = 2 THEN 0.5
             WHEN t = k // 2 + 1 THEN CASE WHEN k = 3 THEN 0.4 ELSE 0.3 END
             WHEN t = 1 OR t = k THEN 0.3 ELSE 0.1 / (k - 3) END AS w_shape
      FROM k),
u AS (
  SELECT 'First Touch' AS model, VendorKey, first_touch AS credit FROM c UNION ALL
  SELECT 'Last Touch', VendorKey, last_touch FROM c UNION ALL
  SELECT 'Linear', VendorKey, linear FROM c UNION ALL
  SELECT 'Time Decay', VendorKey, time_decay FROM c UNION ALL
  SELECT 'U-Shape', VendorKey, u_shape FROM c UNION ALL
  SELECT 'W-Shape', VendorKey, w_shape FROM c),
g AS (SELECT model, VendorKey, sum(credit) AS credit FROM u GROUP BY ALL),
sh AS (SELECT model, VendorKey, credit / sum(credit) OVER (PARTITION BY model) AS share FROM g),
ts AS (SELECT VendorKey, count(*) / sum(count(*)) OVER () AS share FROM k GROUP BY ALL),
vendors AS (SELECT DISTINCT VendorKey FROM sh UNION SELECT VendorKey FROM ts),
models AS (SELECT DISTINCT model FROM sh),
grid AS (SELECT m.model, v.VendorKey, coalesce(sh.share, 0) AS share, coalesce(ts.share, 0) AS touch_share
         FROM models m CROSS JOIN vendors v
         LEFT JOIN sh ON sh.model = m.model AND sh.VendorKey = v.VendorKey
         LEFT JOIN ts ON ts.VendorKey = v.VendorKey),
tot AS (SELECT VendorKey, sum(share) AS all_share FROM grid GROUP BY ALL),
sc AS (SELECT g.model,
              100 * (1 - sum(abs(g.share - g.touch_share)) / 2) AS behavioural_fit,
              100 * (1 - sum(abs(g.share - (t.all_share - g.share) / 5)) / 2) AS operational_trust
       FROM grid g JOIN tot t ON t.VendorKey = g.VendorKey GROUP BY g.model),
f AS (SELECT *, 0.4 * behavioural_fit + 0.6 * operational_trust AS fit_score FROM sc)
SELECT model, behavioural_fit, operational_trust, fit_score,
       row_number() OVER (ORDER BY fit_score DESC, model DESC) = 1 AS recommended
FROM f
