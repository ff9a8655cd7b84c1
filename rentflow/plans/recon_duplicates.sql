-- Lead rows per extract date repeating an email or a ten-digit phone already seen.
WITH e AS (SELECT run_date, lower(trim(Email)) AS k, count(*) - 1 AS x FROM crm_leads
           WHERE coalesce(lower(trim(Email)), '') <> '' GROUP BY ALL),
p0 AS (SELECT run_date, regexp_replace(Phone, '[^0-9]', '', 'g') AS d FROM crm_leads),
p AS (SELECT run_date, CASE WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) ELSE d END AS k FROM p0),
pg AS (SELECT run_date, k, count(*) - 1 AS x FROM p WHERE length(k) = 10 GROUP BY ALL),
u AS (SELECT run_date, 'DEDUP_EMAIL' AS action_type, sum(x) AS rows FROM e GROUP BY ALL
      UNION ALL SELECT run_date, 'DEDUP_PHONE', sum(x) FROM pg GROUP BY ALL)
SELECT run_date, action_type, CAST(rows AS BIGINT) AS rows FROM u WHERE rows > 0
