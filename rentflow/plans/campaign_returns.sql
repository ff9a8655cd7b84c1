-- What each campaign cost and brought, from the newest live version of every record.
WITH c AS (SELECT *, trim(Id) AS cid, row_number() OVER (PARTITION BY trim(Id) ORDER BY SystemModstamp DESC, run_date DESC) AS rn
           FROM crm_campaigns WHERE trim(IsDeleted) = 'False' AND coalesce(trim(Id), '') <> ''),
l AS (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC, run_date DESC) AS rn
      FROM crm_leads WHERE trim(IsDeleted) = 'False'),
o AS (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC, run_date DESC) AS rn
      FROM crm_opportunities WHERE trim(IsDeleted) = 'False'),
best AS (SELECT *, row_number() OVER (PARTITION BY LeadId__c ORDER BY SystemModstamp DESC, Id DESC) AS pick
         FROM o WHERE rn = 1 AND LeadId__c IS NOT NULL),
b AS (SELECT trim(l.Campaign__c) AS cid, count(*) AS leads,
             count(*) FILTER (trim(l.IsConverted) = 'True' AND best.Id IS NOT NULL) AS leases,
             sum(coalesce(TRY_CAST(regexp_replace(best.MonthlyRent__c, '[$,]', '', 'g') AS DECIMAL(18,4)), 0) * 12)
               FILTER (trim(l.IsConverted) = 'True' AND best.Id IS NOT NULL) AS lease_value
      FROM l LEFT JOIN best ON best.LeadId__c = l.Id AND best.pick = 1 WHERE l.rn = 1 GROUP BY 1),
n AS (SELECT cid, TRY_CAST(trim(BudgetedCost) AS DECIMAL(18,2)) AS budget, TRY_CAST(trim(ActualCost) AS DECIMAL(18,2)) AS actual_cost
      FROM c WHERE rn = 1)
SELECT n.cid AS campaign_id, coalesce(leads, 0) AS leads, coalesce(leases, 0) AS leases,
       CAST(coalesce(lease_value, 0) AS DECIMAL(28,2)) AS lease_value, budget, actual_cost,
       CAST(actual_cost AS DOUBLE) / nullif(leases, 0) AS cost_per_lease, actual_cost > budget AS over_budget
FROM n LEFT JOIN b ON b.cid = n.cid
