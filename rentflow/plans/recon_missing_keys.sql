-- Rows per date and source whose property is unknown, and hinted exports with an empty platform or DSP.
WITH k AS (SELECT PropertyKey FROM properties),
s AS (SELECT run_date, source, 'MISSING_PROPERTY' AS action_type FROM spend_exports
      WHERE coalesce(trim(property_ref), '') <> ''
        AND (NOT regexp_matches(trim(property_ref), '^PROP[0-9]+$')
             OR TRY_CAST(substr(trim(property_ref), 5) AS BIGINT) NOT IN (SELECT PropertyKey FROM k)
             OR TRY_CAST(substr(trim(property_ref), 5) AS BIGINT) IS NULL)),
l AS (SELECT run_date, 'crm_leads' AS source, 'MISSING_PROPERTY' AS action_type FROM crm_leads
      WHERE NOT coalesce(regexp_matches(trim(Property__c), '^PROP[0-9]+$'), false)
         OR coalesce(TRY_CAST(substr(trim(Property__c), 5) AS BIGINT) NOT IN (SELECT PropertyKey FROM k), true)),
o AS (SELECT run_date, 'ops_snapshots' AS source, 'MISSING_PROPERTY' AS action_type FROM ops_snapshots
      WHERE NOT coalesce(regexp_matches(trim(PropertyID), '^[0-9]+$'), false)
         OR coalesce(TRY_CAST(trim(PropertyID) AS BIGINT) NOT IN (SELECT PropertyKey FROM k), true)),
v AS (SELECT run_date, source, 'MISSING_VENDOR' AS action_type FROM spend_exports
      WHERE source IN ('meta_ads_export', 'display_dsp') AND coalesce(trim(vendor_hint), '') = ''),
u AS (SELECT * FROM s UNION ALL SELECT * FROM l UNION ALL SELECT * FROM o UNION ALL SELECT * FROM v)
SELECT run_date, source, action_type, count(*) AS rows FROM u GROUP BY ALL
