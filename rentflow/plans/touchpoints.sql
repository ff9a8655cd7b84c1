-- Journey touches per touch vendor and calendar month.
SELECT VendorKey, CAST(date_trunc('month', TouchTime) AS DATE) AS month, count(*) AS touches
FROM journey_touches
GROUP BY ALL
