-- Tasks of converted leads from zero to seven days before the lease, with their funnel stage.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, Id ORDER BY SystemModstamp DESC) AS rn_
    FROM crm_leads WHERE trim(IsDeleted) = 'False') WHERE rn_ = 1), opp AS (
  SELECT * FROM (
    SELECT run_date, LeadId__c AS lead_id, Id AS opportunity_id, MonthlyRent__c,
           coalesce(CASE WHEN regexp_matches(LeaseStartDate__c, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(LeaseStartDate__c, '%Y-%m-%d') AS DATE) END,
                    CASE WHEN regexp_matches(CloseDate, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(CloseDate, '%Y-%m-%d') AS DATE) END) AS lease_date,
           row_number() OVER (PARTITION BY run_date, LeadId__c ORDER BY SystemModstamp DESC, Id DESC) AS rn
    FROM crm_opportunities WHERE trim(IsDeleted) = 'False' AND LeadId__c IS NOT NULL) WHERE rn = 1), conv AS (
  SELECT c.run_date, c.Id AS lead_id, o.lease_date FROM cur c
  LEFT JOIN opp o ON o.run_date = c.run_date AND o.lead_id = c.Id
  WHERE trim(c.IsConverted) = 'True'),
tasks AS (
  SELECT DISTINCT run_date, Id AS task_id, WhoId AS lead_id, ActivityDate, Type,
         CASE WHEN regexp_matches(ActivityDate, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(ActivityDate, '%Y-%m-%d') AS DATE) END AS activity_date
  FROM crm_tasks WHERE trim(IsDeleted) = 'False' AND WhoId IS NOT NULL)
SELECT c.run_date, c.lead_id, t.task_id, CAST(c.lease_date - t.activity_date AS INTEGER) AS days_before,
       CASE trim(t.Type) WHEN 'Lead' THEN 4 WHEN 'Tour' THEN 3 WHEN 'Lease' THEN 5 ELSE 4 END AS funnel_stage_key
FROM conv c JOIN tasks t ON t.run_date = c.run_date AND t.lead_id = c.lead_id
WHERE c.lease_date - t.activity_date BETWEEN 0 AND 7
