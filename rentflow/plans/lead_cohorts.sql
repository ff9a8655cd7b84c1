-- How each week's new leads progress to tours and leases, by lead source.
WITH l AS (SELECT *, TRY_CAST(substr(CreatedDate, 1, 10) AS DATE) AS created,
                  row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC, run_date DESC) AS rn
           FROM crm_leads WHERE trim(IsDeleted) = 'False'),
t AS (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC, run_date DESC) AS rn
      FROM crm_tasks WHERE trim(IsDeleted) = 'False'),
o AS (SELECT *, coalesce(TRY_CAST(LeaseStartDate__c AS DATE), TRY_CAST(CloseDate AS DATE)) AS lease,
             row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC, run_date DESC) AS rn
      FROM crm_opportunities WHERE trim(IsDeleted) = 'False'),
tours AS (SELECT l.Id, min(TRY_CAST(t.ActivityDate AS DATE)) - any_value(l.created) AS days
          FROM l JOIN t ON t.WhoId = l.Id AND trim(t.Type) = 'Tour' AND TRY_CAST(t.ActivityDate AS DATE) >= l.created
          WHERE l.rn = 1 AND t.rn = 1 GROUP BY l.Id),
leases AS (SELECT l.Id, min(o.lease) - any_value(l.created) AS days
           FROM l JOIN o ON o.LeadId__c = l.Id AND o.lease >= l.created
           WHERE l.rn = 1 AND o.rn = 1 AND trim(l.IsConverted) = 'True' GROUP BY l.Id)
SELECT CAST(date_trunc('week', created) AS DATE) AS week, LeadSource, count(*) AS leads, count(tours.days) AS toured,
       count(leases.days) AS leased, median(tours.days) AS median_days_to_tour, median(leases.days) AS median_days_to_lease
FROM l LEFT JOIN tours ON tours.Id = l.Id LEFT JOIN leases ON leases.Id = l.Id
WHERE rn = 1 AND created IS NOT NULL GROUP BY ALL
