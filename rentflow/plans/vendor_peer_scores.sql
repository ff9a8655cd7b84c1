-- Each vendor's monthly impressions against the mean over vendors, in 25-point steps.
WITH v AS (SELECT VendorKey, CAST(date_trunc('month', strptime(CAST(DateKey AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
                  sum(Impressions) AS imp FROM baseline_marketing_daily GROUP BY ALL),
r AS (SELECT *, CASE WHEN avg(imp) OVER (PARTITION BY month) <> 0 THEN imp / avg(imp) OVER (PARTITION BY month) END AS ratio FROM v)
SELECT VendorKey, month, ratio,
       CAST(CASE WHEN ratio IS NULL THEN NULL WHEN ratio >= 1 THEN 100 WHEN ratio >= 0.75 THEN 75 WHEN ratio >= 0.5 THEN 50
                 WHEN ratio >= 0.25 THEN 25 ELSE 0 END AS INTEGER) AS score
FROM r
