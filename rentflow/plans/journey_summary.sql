-- Prospects, converted, multi-touch prospects and conversion rate per property.
WITH p AS (SELECT PropertyKey, ProspectKey, count(*) AS n, max(Converted) AS conv FROM journey_touches GROUP BY ALL)
SELECT PropertyKey, count(*) AS prospects, count(*) FILTER (WHERE conv = 1) AS converted,
       count(*) FILTER (WHERE n > 1) AS multi_touch,
       count(*) FILTER (WHERE conv = 1) / count(*) AS conversion_rate
FROM p GROUP BY ALL
