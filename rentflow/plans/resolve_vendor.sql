-- Vendor and channel of each current lead: UTM pair, else active mapped campaign, else organic.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_date, Id ORDER BY SystemModstamp DESC) AS rn_ FROM crm_leads)
  WHERE rn_ = 1),
camp AS (
  SELECT trim(c.Id) AS cid,
         CASE WHEN regexp_matches(StartDate, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(StartDate, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN regexp_matches(EndDate, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(EndDate, '%Y-%m-%d') AS DATE) END AS e,
         coalesce(trim(EndDate), '') <> '' AS has_end,
         CASE WHEN lower(trim(c.VendorName__c)) = 'google'
              THEN CASE WHEN trim(c.ChannelType__c) = 'Display' THEN 8 ELSE 4 END
              ELSE (SELECT min(v.VendorKey) FROM ad_vendors v
                    WHERE v.UtmSource = lower(trim(c.VendorName__c)) AND v.VendorKey <> 12) END AS vk
  FROM crm_campaigns c WHERE trim(c.IsDeleted) = 'False'),
utm AS (
  SELECT l.run_date, l.Id, v.VendorKey AS uv FROM cur l JOIN ad_vendors v
    ON coalesce(trim(l.UTM_Source__c), '') <> '' AND coalesce(trim(l.UTM_Medium__c), '') <> ''
   AND v.UtmSource = lower(trim(l.UTM_Source__c)) AND v.UtmMedium = lower(trim(l.UTM_Medium__c)) AND v.VendorKey <> 12),
cm AS (
  SELECT l.run_date, l.Id, min(c.vk) AS cv FROM cur l JOIN camp c ON c.cid = l.Campaign__c
  WHERE c.vk IS NOT NULL AND c.s <= l.run_date AND (NOT c.has_end OR c.e >= l.run_date) GROUP BY ALL),
r AS (SELECT l.run_date, l.Id, coalesce(u.uv, m.cv, 12) AS vendor_key,
             CASE WHEN u.uv IS NOT NULL THEN 'UTM' WHEN m.cv IS NOT NULL THEN 'CAMPAIGN' ELSE 'ORGANIC' END AS method
      FROM cur l LEFT JOIN utm u ON u.run_date = l.run_date AND u.Id = l.Id
      LEFT JOIN cm m ON m.run_date = l.run_date AND m.Id = l.Id)
SELECT r.run_date, r.Id AS lead_id, CAST(r.vendor_key AS BIGINT) AS vendor_key, CAST(v.ChannelKey AS INTEGER) AS channel_key,
       r.method, r.vendor_key = 12 AS is_organic
FROM r JOIN ad_vendors v ON v.VendorKey = r.vendor_key
