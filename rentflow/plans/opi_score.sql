-- Operations index per property and reporting month; missing inputs count as zero.
WITH span AS (
  SELECT CAST(strptime(CAST(min(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS lo,
         CAST(strptime(CAST(max(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS hi
  FROM baseline_property_daily),
periods AS (
  SELECT CAST(g.m AS DATE) AS month, greatest(CAST(g.m AS DATE), lo) AS pstart, least(last_day(CAST(g.m AS DATE)), hi) AS pend
  FROM span, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)),
bmd AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM baseline_marketing_daily),
bpd AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM baseline_property_daily), f AS (
  SELECT pr.PropertyKey, p.month, p.pstart, p.pend, pr.TotalUnits AS units,
         s.OccupiedUnits AS occ_n, s.VacantUnits AS vac_n, s.AvailableUnits AS avail,
         s.LeaseExpirations_Next60D AS exp60, s.ScheduledMoveIns_Next60D AS sch60,
         (SELECT coalesce(sum(MoveIns), 0) FROM bpd b WHERE b.PropertyKey = pr.PropertyKey AND b.d BETWEEN p.pend - 29 AND p.pend) AS mi30,
         (SELECT coalesce(sum(NewLeases), 0) FROM bpd b WHERE b.PropertyKey = pr.PropertyKey AND b.d BETWEEN p.pend - 29 AND p.pend) AS nl30,
         (SELECT coalesce(sum(MoveIns), 0) - coalesce(sum(MoveOuts), 0) FROM bpd b WHERE b.PropertyKey = pr.PropertyKey AND b.d BETWEEN p.pstart AND p.pend) AS net_n
  FROM properties pr CROSS JOIN periods p
  LEFT JOIN bpd s ON s.PropertyKey = pr.PropertyKey AND s.d = p.pend),
x AS (
  SELECT PropertyKey, month,
         CASE WHEN occ_n + vac_n <> 0 THEN occ_n / (occ_n + vac_n) END AS occ,
         CASE WHEN units <> 0 THEN avail / units END AS ready,
         CASE WHEN mi30 <> 0 AND avail IS NOT NULL THEN least(180.0, avail / (mi30 / 30.0)) END AS absorption,
         CASE WHEN exp60 <> 0 THEN CAST(sch60 AS DOUBLE) / CAST(exp60 AS DOUBLE) END AS coverage,
         CASE WHEN units <> 0 THEN nl30 / units END AS velocity,
         CASE WHEN units <> 0 THEN net_n / units END AS net
  FROM f),
z AS (SELECT *, coalesce(occ, 0) AS o, coalesce(ready, 0) AS r, coalesce(absorption, 0) AS a, coalesce(coverage, 0) AS c,
             coalesce(velocity, 0) AS v, coalesce(net, 0) AS n FROM x)
SELECT PropertyKey, month,
  0.20 * least(100, greatest(0, (o - 0.605) / (0.933 - 0.605) * 100))
  + 0.10 * (100 - least(100, greatest(0, (r - 0.067) / (0.395 - 0.067) * 100)))
  + 0.15 * (100 - least(100, greatest(0, (a - 20.56) / (166.2 - 20.56) * 100)))
  + 0.20 * least(100, greatest(0, (c - 0.45) / (0.95 - 0.45) * 100))
  + 0.15 * least(100, greatest(0, (v - 0.0073) / (0.0536 - 0.0073) * 100))
  + 0.10 * least(100, greatest(0, (n + 0.8115) / (0.0483 + 0.8115) * 100))
  + CASE WHEN a <= 60 THEN 10 ELSE 0 END AS opi,
  CAST((occ IS NULL)::INT + (ready IS NULL)::INT + (absorption IS NULL)::INT + (coverage IS NULL)::INT
       + (velocity IS NULL)::INT + (net IS NULL)::INT AS INTEGER) AS missing_inputs
FROM z
