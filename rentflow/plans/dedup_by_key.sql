-- Rows, distinct primary keys and rows dropped per canonical dataset.
SELECT 'baseline_marketing_daily' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT DateKey, PropertyKey, VendorKey FROM baseline_marketing_daily)) AS keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT DateKey, PropertyKey, VendorKey FROM baseline_marketing_daily)) AS dropped
FROM baseline_marketing_daily
UNION ALL
SELECT 'baseline_property_daily', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT DateKey, PropertyKey FROM baseline_property_daily)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT DateKey, PropertyKey FROM baseline_property_daily))
FROM baseline_property_daily
UNION ALL
SELECT 'journey_touches', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT ProspectKey, TouchTime, VendorKey, FunnelStageKey FROM journey_touches)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT ProspectKey, TouchTime, VendorKey, FunnelStageKey FROM journey_touches))
FROM journey_touches
