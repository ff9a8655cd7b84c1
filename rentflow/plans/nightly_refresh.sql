-- Keys and spend per gold fact, date and source after all loads of the night.
WITH t AS (SELECT *, CASE WHEN source IN ('bing_ads_export', 'zillow_leads')
       THEN CASE WHEN regexp_matches(report_date, '^\d{2}/\d{2}/\d{4}$') THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE) END
       ELSE CASE WHEN regexp_matches(report_date, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END END AS date, CASE WHEN regexp_matches(trim(property_ref), '^PROP[0-9]+$') THEN TRY_CAST(substr(trim(property_ref), 5) AS BIGINT) END AS property_key, CASE source WHEN 'zillow_leads' THEN 1 WHEN 'apartments_com' THEN 2 WHEN 'apartment_list' THEN 3 WHEN 'bing_ads_export' THEN 5
  WHEN 'google_ads_export' THEN CASE lower(trim(vendor_hint)) WHEN 'search' THEN 4 WHEN 'display' THEN 8 END
  WHEN 'meta_ads_export' THEN CASE lower(trim(vendor_hint)) WHEN 'facebook' THEN 6 WHEN 'instagram' THEN 7 END
  WHEN 'display_dsp' THEN CASE lower(trim(vendor_hint)) WHEN 'stackadapt' THEN 9 WHEN 'tradedesk' THEN 10 END END AS vendor_key, CASE WHEN regexp_matches(regexp_replace(spend, '[$,\s]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
       THEN CAST(regexp_replace(spend, '[$,\s]', '', 'g') AS DECIMAL(18,4)) END AS amount FROM (SELECT DISTINCT * FROM spend_exports)),
failing AS (SELECT DISTINCT DateKey FROM baseline_property_daily WHERE AttributedNewLeases > NewLeases),
spend AS (
  SELECT DateKey, 1 AS DataSource, PropertyKey, VendorKey, Spend FROM baseline_marketing_daily
  UNION ALL
  SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER), 3, property_key, vendor_key, amount
  FROM t JOIN properties pr ON pr.PropertyKey = t.property_key AND pr.IsActive = 1
  WHERE date IS NOT NULL AND vendor_key IS NOT NULL AND amount IS NOT NULL),
operations AS (
  SELECT DateKey, 1 AS DataSource, PropertyKey FROM baseline_property_daily
  UNION ALL
  SELECT CAST(strftime(run_date, '%Y%m%d') AS INTEGER), 4, pr.PropertyKey
  FROM ops_snapshots o JOIN properties pr ON pr.IsActive = 1 AND regexp_matches(trim(o.PropertyID), '^[0-9]+$')
       AND pr.PropertyKey = TRY_CAST(trim(o.PropertyID) AS BIGINT))
SELECT 'spend' AS fact, DateKey, DataSource, count(DISTINCT (PropertyKey, VendorKey)) AS keys,
       CAST(sum(Spend) AS DECIMAL(28,4)) AS total_spend
FROM spend WHERE DataSource <> 1 OR DateKey NOT IN (SELECT DateKey FROM failing) GROUP BY ALL
UNION ALL
SELECT 'operations', DateKey, DataSource, count(DISTINCT PropertyKey), NULL
FROM operations WHERE DataSource <> 1 OR DateKey NOT IN (SELECT DateKey FROM failing) GROUP BY ALL
