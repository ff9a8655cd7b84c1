-- Rejected spend export rows with the first failing check and the whole raw row.
WITH r AS (
  SELECT s.*, CASE WHEN pr.PropertyKey IS NULL THEN 'INVALID_PROPERTY' WHEN (CASE source WHEN 'zillow_leads' THEN 1 WHEN 'apartments_com' THEN 2 WHEN 'apartment_list' THEN 3 WHEN 'bing_ads_export' THEN 5
  WHEN 'google_ads_export' THEN CASE lower(trim(vendor_hint)) WHEN 'search' THEN 4 WHEN 'display' THEN 8 END
  WHEN 'meta_ads_export' THEN CASE lower(trim(vendor_hint)) WHEN 'facebook' THEN 6 WHEN 'instagram' THEN 7 END
  WHEN 'display_dsp' THEN CASE lower(trim(vendor_hint)) WHEN 'stackadapt' THEN 9 WHEN 'tradedesk' THEN 10 END END) IS NULL THEN 'INVALID_VENDOR' END AS reason_
  FROM spend_exports s LEFT JOIN properties pr ON pr.IsActive = 1 AND pr.PropertyKey = (CASE WHEN regexp_matches(trim(property_ref), '^PROP[0-9]+$') THEN TRY_CAST(substr(trim(property_ref), 5) AS BIGINT) END))
SELECT run_date, source_file, reason_ AS reason,
       to_json(struct_pack(source := source, run_date := run_date, report_date := report_date, property_ref := property_ref,
         campaign_id := campaign_id, campaign_name := campaign_name, vendor_hint := vendor_hint, impressions := impressions,
         clicks := clicks, conversions := conversions, spend := spend, source_file := source_file)) AS raw_data
FROM r WHERE reason_ IS NOT NULL
