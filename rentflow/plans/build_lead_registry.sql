-- One row per extract date and current live lead with its opportunity, membership and task count.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, Id ORDER BY SystemModstamp DESC) AS rn_
    FROM crm_leads WHERE trim(IsDeleted) = 'False') WHERE rn_ = 1), opp AS (
  SELECT * FROM (
    SELECT run_date, LeadId__c AS lead_id, Id AS opportunity_id, MonthlyRent__c,
           coalesce(CASE WHEN regexp_matches(LeaseStartDate__c, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(LeaseStartDate__c, '%Y-%m-%d') AS DATE) END,
                    CASE WHEN regexp_matches(CloseDate, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(CloseDate, '%Y-%m-%d') AS DATE) END) AS lease_date,
           row_number() OVER (PARTITION BY run_date, LeadId__c ORDER BY SystemModstamp DESC, Id DESC) AS rn
    FROM crm_opportunities WHERE trim(IsDeleted) = 'False' AND LeadId__c IS NOT NULL) WHERE rn = 1),
mem AS (SELECT run_date, LeadId AS lead_id, arg_min(CampaignId, Id) AS campaign_id
        FROM crm_campaign_members WHERE trim(IsDeleted) = 'False' AND LeadId IS NOT NULL GROUP BY ALL),
tk AS (SELECT run_date, WhoId AS lead_id, count(DISTINCT Id) AS task_count
       FROM crm_tasks WHERE trim(IsDeleted) = 'False' AND WhoId IS NOT NULL GROUP BY ALL),
rent AS (SELECT *, regexp_replace(MonthlyRent__c, '[$,\s]', '', 'g') AS r FROM opp)
SELECT c.run_date, c.Id AS lead_id,
       CASE WHEN regexp_matches(trim(c.Property__c), '^PROP[0-9]+$') THEN TRY_CAST(substr(trim(c.Property__c), 5) AS BIGINT) END AS property_key,
       coalesce(trim(c.IsConverted) = 'True', false) AS converted,
       o.opportunity_id, o.lease_date,
       CAST(round(CASE WHEN regexp_matches(o.r, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(o.r AS DECIMAL(18,4)) * 12 END, 2) AS DECIMAL(18,2)) AS lease_value_annual,
       m.campaign_id, coalesce(t.task_count, 0) AS task_count
FROM cur c
LEFT JOIN rent o ON o.run_date = c.run_date AND o.lead_id = c.Id
LEFT JOIN mem m ON m.run_date = c.run_date AND m.lead_id = c.Id
LEFT JOIN tk t ON t.run_date = c.run_date AND t.lead_id = c.Id
