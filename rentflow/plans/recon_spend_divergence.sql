-- Per vendor file and date, material property-day gaps between exported and baseline spend.
WITH sets AS (SELECT * FROM (VALUES ('zillow_leads', 1), ('apartments_com', 2), ('apartment_list', 3), ('google_ads_export', 4),
                 ('google_ads_export', 8), ('bing_ads_export', 5), ('meta_ads_export', 6), ('meta_ads_export', 7),
                 ('display_dsp', 9), ('display_dsp', 10)) AS v(source, VendorKey)),
t AS (SELECT run_date, source, CASE WHEN source IN ('bing_ads_export', 'zillow_leads')
       THEN CASE WHEN regexp_matches(report_date, '^\d{2}/\d{2}/\d{4}$') THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE) END
       ELSE CASE WHEN regexp_matches(report_date, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END END AS date, CASE WHEN regexp_matches(trim(property_ref), '^PROP[0-9]+$') THEN TRY_CAST(substr(trim(property_ref), 5) AS BIGINT) END AS PropertyKey, coalesce(CASE WHEN regexp_matches(regexp_replace(spend, '[$,\s]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
       THEN CAST(regexp_replace(spend, '[$,\s]', '', 'g') AS DECIMAL(18,4)) END, 0) AS amount FROM spend_exports),
b AS (SELECT run_date, source, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS DateKey, PropertyKey, sum(amount) AS bronze
      FROM t WHERE date IS NOT NULL AND PropertyKey IS NOT NULL GROUP BY ALL),
c AS (SELECT s.source, m.DateKey, m.PropertyKey, sum(m.Spend) AS canonical
      FROM baseline_marketing_daily m JOIN sets s ON s.VendorKey = m.VendorKey GROUP BY ALL),
j AS (SELECT b.*, coalesce(c.canonical, 0) AS canonical FROM b
      LEFT JOIN c ON c.source = b.source AND c.DateKey = b.DateKey AND c.PropertyKey = b.PropertyKey),
m AS (SELECT run_date, source, count(*) AS properties, sum(bronze - canonical) AS delta, sum(canonical) AS canon FROM j
      WHERE abs(bronze - canonical) > 1 OR abs(bronze - canonical) > canonical * 0.01 GROUP BY ALL)
SELECT run_date, source, properties, CAST(round(delta, 4) AS DECIMAL(18,4)) AS delta,
       CASE WHEN canon <> 0 THEN CAST(round(delta / canon, 6) AS DECIMAL(18,6)) END AS ratio
FROM m
