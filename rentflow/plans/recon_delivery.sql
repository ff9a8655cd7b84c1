-- Missing source folders and missing files per date of the nightly deliveries.
WITH f AS (
  SELECT DISTINCT run_date, 'spend' AS family, source AS file FROM spend_exports
  UNION SELECT DISTINCT run_date, 'crm', 'crm_leads' FROM crm_leads
  UNION SELECT DISTINCT run_date, 'crm', 'crm_opportunities' FROM crm_opportunities
  UNION SELECT DISTINCT run_date, 'crm', 'crm_tasks' FROM crm_tasks
  UNION SELECT DISTINCT run_date, 'crm', 'crm_campaigns' FROM crm_campaigns
  UNION SELECT DISTINCT run_date, 'crm', 'crm_campaign_members' FROM crm_campaign_members
  UNION SELECT DISTINCT run_date, 'ops', 'ops_snapshots' FROM ops_snapshots),
e AS (SELECT * FROM (VALUES ('spend', 'google_ads_export'), ('spend', 'bing_ads_export'), ('spend', 'meta_ads_export'),
        ('spend', 'zillow_leads'), ('spend', 'apartments_com'), ('spend', 'apartment_list'), ('spend', 'display_dsp'),
        ('crm', 'crm_leads'), ('crm', 'crm_opportunities'), ('crm', 'crm_tasks'), ('crm', 'crm_campaigns'),
        ('crm', 'crm_campaign_members'), ('ops', 'ops_snapshots')) AS v(family, file)),
d AS (SELECT CAST(g.x AS DATE) AS run_date FROM (SELECT min(run_date) AS lo, max(run_date) AS hi FROM f),
        generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(x)),
fam AS (SELECT d.run_date, e.family, bool_or(f.file IS NOT NULL) AS any_present
        FROM d CROSS JOIN e LEFT JOIN f ON f.run_date = d.run_date AND f.family = e.family AND f.file = e.file GROUP BY ALL)
SELECT run_date, family, 'MISSING_FOLDER' AS action_type, NULL AS file FROM fam WHERE NOT any_present
UNION ALL
SELECT d.run_date, e.family, 'MISSING_BRONZE', e.file FROM d CROSS JOIN e
JOIN fam ON fam.run_date = d.run_date AND fam.family = e.family AND fam.any_present
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.run_date = d.run_date AND f.family = e.family AND f.file = e.file)
