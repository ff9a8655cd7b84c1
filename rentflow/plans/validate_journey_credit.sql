-- Converted prospects whose journey cannot carry one lease of credit, with the first problem found.
WITH p AS (
  SELECT ProspectKey, max(Converted) AS anyc, min(Converted) AS minc, count(LeaseDate) AS wd, count(*) AS n,
         count(DISTINCT LeaseDate) AS dd,
         count(*) FILTER (WHERE LeaseDate - CAST(TouchTime AS DATE) BETWEEN 0 AND 7) AS elig
  FROM journey_touches GROUP BY ALL)
SELECT ProspectKey,
       CASE WHEN wd = 0 THEN 'NO_LEASE_DATE' WHEN elig = 0 THEN 'NO_ELIGIBLE_TOUCH'
            WHEN minc <> anyc OR dd > 1 OR wd < n THEN 'MIXED_CONVERSION' END AS problem
FROM p WHERE anyc = 1 AND (wd = 0 OR elig = 0 OR minc <> anyc OR dd > 1 OR wd < n)
