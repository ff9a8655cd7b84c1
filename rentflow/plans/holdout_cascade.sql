-- Rows per extract date and table before and after holding out a seeded tenth of converted leads.
WITH conv AS (SELECT DISTINCT run_date, Id FROM crm_leads WHERE trim(IsConverted) = 'True'),
r AS (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY md5('17:' || Id), Id) AS rn,
             CAST(round(CAST(count(*) OVER (PARTITION BY run_date) AS DECIMAL(20,2)) * 0.1) AS BIGINT) AS k FROM conv),
held AS (SELECT run_date, Id FROM r WHERE rn <= k),
refs AS (
  SELECT 'crm_leads' AS table_name, run_date, Id AS ref FROM crm_leads UNION ALL
  SELECT 'crm_opportunities', run_date, LeadId__c FROM crm_opportunities UNION ALL
  SELECT 'crm_tasks', run_date, WhoId FROM crm_tasks UNION ALL
  SELECT 'crm_campaign_members', run_date, LeadId FROM crm_campaign_members)
SELECT f.run_date, f.table_name, count(*) AS rows_before, count(*) FILTER (WHERE h.Id IS NULL) AS rows_after
FROM refs f LEFT JOIN held h ON h.run_date = f.run_date AND h.Id = f.ref
GROUP BY ALL
