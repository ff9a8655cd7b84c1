-- Rows per extract file and night, the spend table split by export stem.
SELECT 'crm_leads' AS table_name, source_file, run_date, count(*) AS rows FROM crm_leads GROUP BY ALL
UNION ALL SELECT 'crm_opportunities', source_file, run_date, count(*) FROM crm_opportunities GROUP BY ALL
UNION ALL SELECT 'crm_tasks', source_file, run_date, count(*) FROM crm_tasks GROUP BY ALL
UNION ALL SELECT 'crm_campaigns', source_file, run_date, count(*) FROM crm_campaigns GROUP BY ALL
UNION ALL SELECT 'crm_campaign_members', source_file, run_date, count(*) FROM crm_campaign_members GROUP BY ALL
UNION ALL SELECT source, source_file, run_date, count(*) FROM spend_exports GROUP BY ALL
UNION ALL SELECT 'ops_snapshots', source_file, run_date, count(*) FROM ops_snapshots GROUP BY ALL
