-- Tasks, opportunities and memberships pointing at a lead missing from that date's lead file.
WITH ids AS (SELECT DISTINCT run_date, trim(Id) AS ref FROM crm_leads),
dates AS (SELECT DISTINCT run_date FROM crm_leads),
r AS (SELECT run_date, trim(WhoId) AS ref, 'ORPHAN_TASK' AS action_type FROM crm_tasks
      UNION ALL SELECT run_date, trim(LeadId__c), 'ORPHAN_OPP' FROM crm_opportunities
      UNION ALL SELECT run_date, trim(LeadId), 'ORPHAN_OPP' FROM crm_campaign_members)
SELECT r.run_date, r.action_type, count(*) AS rows FROM r
WHERE coalesce(r.ref, '') <> '' AND r.run_date IN (SELECT run_date FROM dates)
  AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.run_date = r.run_date AND ids.ref = r.ref)
GROUP BY ALL
