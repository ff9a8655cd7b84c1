-- The current version of each lead per extract date and how many other rows it replaced.
SELECT run_date, Id, max(SystemModstamp) AS SystemModstamp, count(*) - 1 AS dropped FROM crm_leads GROUP BY ALL
