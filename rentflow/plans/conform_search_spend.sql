-- Search-engine exports summed per report date, property and vendor as source 3.
WITH t AS (SELECT CASE WHEN source = 'bing_ads_export'
       THEN CASE WHEN regexp_matches(report_date, '^\d{2}/\d{2}/\d{4}$') THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE) END
       ELSE CASE WHEN regexp_matches(report_date, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END END AS date, CASE WHEN regexp_matches(trim(property_ref), '^PROP[0-9]+$') THEN TRY_CAST(substr(trim(property_ref), 5) AS BIGINT) END AS pk, CASE source WHEN 'bing_ads_export' THEN 5
  WHEN 'google_ads_export' THEN CASE lower(trim(vendor_hint)) WHEN 'search' THEN 4 WHEN 'display' THEN 8 END END AS vk, CASE WHEN regexp_matches(regexp_replace(spend, '[$,\s]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
       THEN CAST(regexp_replace(spend, '[$,\s]', '', 'g') AS DECIMAL(18,4)) END AS amount
           FROM (SELECT DISTINCT * FROM spend_exports WHERE source IN ('google_ads_export', 'bing_ads_export')))
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS DateKey, pk AS PropertyKey, CAST(vk AS BIGINT) AS VendorKey,
       CAST(sum(amount) AS DECIMAL(18,4)) AS Spend, 3 AS DataSource
FROM t WHERE date IS NOT NULL AND pk IS NOT NULL AND vk IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
