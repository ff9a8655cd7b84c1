-- Gold funnel and spend rows of the baseline for dates that pass the publish gate.
WITH bad AS (SELECT DISTINCT DateKey FROM baseline_property_daily WHERE AttributedNewLeases > NewLeases),
u AS (SELECT DateKey, PropertyKey, VendorKey, 1 AS k, Impressions AS v, Spend FROM baseline_marketing_daily
      UNION ALL SELECT DateKey, PropertyKey, VendorKey, 2, Clicks, Spend FROM baseline_marketing_daily
      UNION ALL SELECT DateKey, PropertyKey, VendorKey, 3, Visits, Spend FROM baseline_marketing_daily
      UNION ALL SELECT DateKey, PropertyKey, VendorKey, 4, Leads, Spend FROM baseline_marketing_daily
      UNION ALL SELECT DateKey, PropertyKey, VendorKey, 5, Leases, Spend FROM baseline_marketing_daily)
SELECT DateKey, PropertyKey, VendorKey, k AS FunnelStageKey, CAST(coalesce(v, 0) AS INTEGER) AS MetricValue, Spend, 1 AS DataSource
FROM u WHERE DateKey NOT IN (SELECT DateKey FROM bad)
