-- The six vendors with the best lead-to-lease rate, leases capped at leads per property, vendor and month.
WITH m AS (
  SELECT PropertyKey, VendorKey, date_trunc('month', strptime(CAST(DateKey AS VARCHAR), '%Y%m%d')) AS month,
         sum(Leads) AS leads, least(sum(Leases), sum(Leads)) AS leases
  FROM baseline_marketing_daily GROUP BY ALL),
v AS (SELECT VendorKey, sum(leads) AS leads, sum(leases) AS leases FROM m GROUP BY ALL HAVING sum(leads) > 0),
r AS (SELECT *, leases / leads AS rate, row_number() OVER (ORDER BY leases / leads DESC, VendorKey) AS rank FROM v)
SELECT CAST(rank AS INTEGER) AS rank, VendorKey, leads, leases, rate FROM r WHERE rank <= 6
