-- Lease-velocity change against the prior equal-length period crossed with occupancy.
WITH span AS (
  SELECT CAST(strptime(CAST(min(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS lo,
         CAST(strptime(CAST(max(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS hi
  FROM baseline_property_daily),
periods AS (
  SELECT CAST(g.m AS DATE) AS month, greatest(CAST(g.m AS DATE), lo) AS pstart, least(last_day(CAST(g.m AS DATE)), hi) AS pend
  FROM span, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)),
bmd AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM baseline_marketing_daily),
bpd AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM baseline_property_daily),
g AS (SELECT pr.PropertyKey, pr.TotalUnits AS units, p.month, p.pend, p.pend - CAST(p.pend - p.pstart + 1 AS INTEGER) AS prior_end
      FROM properties pr CROSS JOIN periods p),
v AS (SELECT g.*,
        (SELECT coalesce(sum(NewLeases), 0) FROM bpd b WHERE b.PropertyKey = g.PropertyKey AND b.d BETWEEN g.pend - 29 AND g.pend) AS n_now,
        (SELECT coalesce(sum(NewLeases), 0) FROM bpd b WHERE b.PropertyKey = g.PropertyKey AND b.d BETWEEN g.prior_end - 29 AND g.prior_end) AS n_prior,
        (SELECT CASE WHEN OccupiedUnits + VacantUnits <> 0 THEN OccupiedUnits / (OccupiedUnits + VacantUnits) END
           FROM bpd s WHERE s.PropertyKey = g.PropertyKey AND s.d = g.pend) AS occ_raw
      FROM g),
d AS (SELECT PropertyKey, month, coalesce(occ_raw, 0) AS occ,
             CASE WHEN units <> 0 AND n_prior <> 0 THEN (n_now / units - n_prior / units) / (n_prior / units) END AS delta FROM v)
SELECT PropertyKey, month, delta,
       CASE WHEN delta > 0.05 AND occ < 0.88 THEN 'RECOVER' WHEN delta > 0.05 THEN 'HOLDING'
            WHEN delta < -0.05 AND occ >= 0.88 THEN 'MONITOR' WHEN delta < -0.05 THEN 'PRESSURE' ELSE 'STABLE' END AS signal
FROM d WHERE delta IS NOT NULL
