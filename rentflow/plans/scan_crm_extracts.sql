-- Rows read and kept per CRM extract and night under the deletion rule.
SELECT 'crm_leads' AS table_name, run_date, count(*) AS rows_read, count(*) FILTER (WHERE trim(IsDeleted) = 'False') AS rows_kept FROM crm_leads GROUP BY ALL
UNION ALL SELECT 'crm_opportunities', run_date, count(*), count(*) FILTER (WHERE trim(IsDeleted) = 'False') FROM crm_opportunities GROUP BY ALL
UNION ALL SELECT 'crm_tasks', run_date, count(*), count(*) FILTER (WHERE trim(IsDeleted) = 'False') FROM crm_tasks GROUP BY ALL
UNION ALL SELECT 'crm_campaigns', run_date, count(*), count(*) FILTER (WHERE trim(IsDeleted) = 'False') FROM crm_campaigns GROUP BY ALL
UNION ALL SELECT 'crm_campaign_members', run_date, count(*), count(*) FILTER (WHERE trim(IsDeleted) = 'False') FROM crm_campaign_members GROUP BY ALL
