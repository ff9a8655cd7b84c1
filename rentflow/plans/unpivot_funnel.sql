-- The wide baseline funnel as one row per date, property, vendor and stage.
SELECT DateKey, PropertyKey, VendorKey, k AS FunnelStageKey, CAST(coalesce(v, 0) AS INTEGER) AS MetricValue, 1 AS DataSource
FROM (SELECT DateKey, PropertyKey, VendorKey, 1 AS k, Impressions AS v FROM baseline_marketing_daily
      UNION ALL SELECT DateKey, PropertyKey, VendorKey, 2, Clicks FROM baseline_marketing_daily
      UNION ALL SELECT DateKey, PropertyKey, VendorKey, 3, Visits FROM baseline_marketing_daily
      UNION ALL SELECT DateKey, PropertyKey, VendorKey, 4, Leads FROM baseline_marketing_daily
      UNION ALL SELECT DateKey, PropertyKey, VendorKey, 5, Leases FROM baseline_marketing_daily)
