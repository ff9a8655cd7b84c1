-- Campaigns running on each business date.
WITH c AS (
  SELECT * FROM (
    SELECT trim(Id) AS campaign_id, StartDate, EndDate,
           row_number() OVER (PARTITION BY trim(Id) ORDER BY SystemModstamp DESC) AS rn
    FROM crm_campaigns WHERE trim(IsDeleted) = 'False' AND coalesce(trim(Id), '') <> '') WHERE rn = 1),
s AS (SELECT campaign_id,
             CASE WHEN regexp_matches(StartDate, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(StartDate, '%Y-%m-%d') AS DATE) END AS s,
             CASE WHEN regexp_matches(EndDate, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(EndDate, '%Y-%m-%d') AS DATE) END AS e,
             coalesce(trim(EndDate), '') = '' AS open_end
      FROM c),
d AS (SELECT DISTINCT CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS date FROM baseline_property_daily)
SELECT d.date, s.campaign_id FROM d JOIN s ON s.s IS NOT NULL AND d.date >= s.s AND (s.open_end OR d.date <= coalesce(s.e, last_day(s.s)))
