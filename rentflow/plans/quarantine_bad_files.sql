-- Status of every expected vendor file per extract date.
WITH src AS (SELECT * FROM (VALUES ('google_ads_export'), ('bing_ads_export'), ('meta_ads_export'), ('zillow_leads'),
                                   ('apartments_com'), ('apartment_list'), ('display_dsp')) AS v(source)),
nights AS (SELECT DISTINCT run_date FROM spend_exports),
st AS (SELECT run_date, source, count(*) AS n, count(CASE WHEN source IN ('bing_ads_export', 'zillow_leads')
       THEN CASE WHEN regexp_matches(report_date, '^\d{2}/\d{2}/\d{4}$') THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE) END
       ELSE CASE WHEN regexp_matches(report_date, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END END) AS parsed FROM spend_exports GROUP BY ALL)
SELECT n.run_date, s.source,
       CASE WHEN st.n IS NULL THEN 'MISSING_FILE' WHEN st.parsed = 0 THEN 'PARSE_FAILED' ELSE 'OK' END AS status,
       coalesce(st.n, 0) AS rows
FROM nights n CROSS JOIN src s LEFT JOIN st ON st.run_date = n.run_date AND st.source = s.source
