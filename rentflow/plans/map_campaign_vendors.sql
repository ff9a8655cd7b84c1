-- Campaign to vendor and channel lookup, latest mapped version per campaign id.
WITH c AS (
  SELECT trim(c.Id) AS campaign_id, c.SystemModstamp, c.run_date,
         CASE WHEN lower(trim(c.VendorName__c)) = 'google'
              THEN CASE WHEN trim(c.ChannelType__c) = 'Display' THEN 8 ELSE 4 END
              ELSE (SELECT min(v.VendorKey) FROM ad_vendors v
                    WHERE v.UtmSource = lower(trim(c.VendorName__c)) AND v.VendorKey <> 12) END AS vendor_key
  FROM crm_campaigns c WHERE trim(c.IsDeleted) = 'False' AND coalesce(trim(c.Id), '') <> ''),
b AS (SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY SystemModstamp DESC, run_date DESC) AS rn
      FROM c WHERE vendor_key IS NOT NULL)
SELECT b.campaign_id, CAST(b.vendor_key AS BIGINT) AS vendor_key, CAST(v.ChannelKey AS INTEGER) AS channel_key
FROM b JOIN ad_vendors v ON v.VendorKey = b.vendor_key WHERE rn = 1
