-- Rows per canonical dataset and slice date.
SELECT 'baseline_marketing_daily' AS dataset, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS date, count(*) AS rows
FROM baseline_marketing_daily GROUP BY ALL
UNION ALL SELECT 'baseline_property_daily', CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE), count(*)
FROM baseline_property_daily GROUP BY ALL
UNION ALL SELECT 'journey_touches', CAST(TouchTime AS DATE), count(*) FROM journey_touches GROUP BY ALL
