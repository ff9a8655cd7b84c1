-- Keys in both the baseline and the exports whose spend differs by more than a cent.
WITH t AS (SELECT *, CASE WHEN source IN ('bing_ads_export', 'zillow_leads')
       THEN CASE WHEN regexp_matches(report_date, '^\d{2}/\d{2}/\d{4}$') THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE) END
       ELSE CASE WHEN regexp_matches(report_date, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END END AS date, CASE WHEN regexp_matches(trim(property_ref), '^PROP[0-9]+$') THEN TRY_CAST(substr(trim(property_ref), 5) AS BIGINT) END AS property_key, CASE source WHEN 'zillow_leads' THEN 1 WHEN 'apartments_com' THEN 2 WHEN 'apartment_list' THEN 3 WHEN 'bing_ads_export' THEN 5
  WHEN 'google_ads_export' THEN CASE lower(trim(vendor_hint)) WHEN 'search' THEN 4 WHEN 'display' THEN 8 END
  WHEN 'meta_ads_export' THEN CASE lower(trim(vendor_hint)) WHEN 'facebook' THEN 6 WHEN 'instagram' THEN 7 END
  WHEN 'display_dsp' THEN CASE lower(trim(vendor_hint)) WHEN 'stackadapt' THEN 9 WHEN 'tradedesk' THEN 10 END END AS vendor_key, CASE WHEN regexp_matches(regexp_replace(spend, '[$,\s]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
       THEN CAST(regexp_replace(spend, '[$,\s]', '', 'g') AS DECIMAL(18,4)) END AS amount FROM (SELECT DISTINCT * FROM spend_exports)),
s AS (SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS DateKey, property_key AS PropertyKey, vendor_key AS VendorKey,
             sum(amount) AS source_spend
      FROM t WHERE date IS NOT NULL AND property_key IS NOT NULL AND vendor_key IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
c AS (SELECT DateKey, PropertyKey, VendorKey, sum(Spend) AS canonical_spend FROM baseline_marketing_daily GROUP BY ALL)
SELECT c.DateKey, c.PropertyKey, c.VendorKey, CAST(canonical_spend AS DECIMAL(18,4)) AS canonical_spend,
       CAST(source_spend AS DECIMAL(18,4)) AS source_spend, CAST(source_spend - canonical_spend AS DECIMAL(18,4)) AS difference
FROM c JOIN s ON s.DateKey = c.DateKey AND s.PropertyKey = c.PropertyKey AND s.VendorKey = c.VendorKey
WHERE abs(source_spend - canonical_spend) > 0.01
