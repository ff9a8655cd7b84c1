-- Vendor impressions, clicks and conversions as funnel stage rows.
WITH t AS (SELECT *, CASE WHEN source IN ('bing_ads_export', 'zillow_leads')
       THEN CASE WHEN regexp_matches(report_date, '^\d{2}/\d{2}/\d{4}$') THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE) END
       ELSE CASE WHEN regexp_matches(report_date, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END END AS date, CASE WHEN regexp_matches(trim(property_ref), '^PROP[0-9]+$') THEN TRY_CAST(substr(trim(property_ref), 5) AS BIGINT) END AS property_key, CASE source WHEN 'zillow_leads' THEN 1 WHEN 'apartments_com' THEN 2 WHEN 'apartment_list' THEN 3 WHEN 'bing_ads_export' THEN 5
  WHEN 'google_ads_export' THEN CASE lower(trim(vendor_hint)) WHEN 'search' THEN 4 WHEN 'display' THEN 8 END
  WHEN 'meta_ads_export' THEN CASE lower(trim(vendor_hint)) WHEN 'facebook' THEN 6 WHEN 'instagram' THEN 7 END
  WHEN 'display_dsp' THEN CASE lower(trim(vendor_hint)) WHEN 'stackadapt' THEN 9 WHEN 'tradedesk' THEN 10 END END AS vendor_key, CASE WHEN regexp_matches(regexp_replace(spend, '[$,\s]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
       THEN CAST(regexp_replace(spend, '[$,\s]', '', 'g') AS DECIMAL(18,4)) END AS amount FROM (SELECT DISTINCT * FROM spend_exports)),
w AS (SELECT run_date, date, property_key, CAST(vendor_key AS BIGINT) AS vendor_key,
             sum(CASE WHEN regexp_matches(trim(impressions), '^[+-]?[0-9]+$') THEN CAST(trim(impressions) AS BIGINT) ELSE 0 END) AS s1,
             sum(CASE WHEN regexp_matches(trim(clicks), '^[+-]?[0-9]+$') THEN CAST(trim(clicks) AS BIGINT) ELSE 0 END) AS s2,
             sum(CASE WHEN regexp_matches(trim(conversions), '^[+-]?[0-9]+$') THEN CAST(trim(conversions) AS BIGINT) ELSE 0 END) AS s5
      FROM t WHERE date IS NOT NULL AND property_key IS NOT NULL AND vendor_key IS NOT NULL GROUP BY ALL)
SELECT run_date, date, property_key, vendor_key, 1 AS funnel_stage_key, CAST(s1 AS BIGINT) AS metric_value FROM w UNION ALL
SELECT run_date, date, property_key, vendor_key, 2, CAST(s2 AS BIGINT) FROM w UNION ALL
SELECT run_date, date, property_key, vendor_key, 5, CAST(s5 AS BIGINT) FROM w
