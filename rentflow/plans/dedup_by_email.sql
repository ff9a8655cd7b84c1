-- Non-master leads of email groups whose whole span of created dates fits seven days.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, Id ORDER BY SystemModstamp DESC) AS rn_
    FROM crm_leads WHERE trim(IsDeleted) = 'False') WHERE rn_ = 1),
c AS (
  SELECT run_date, Id,
         CASE WHEN regexp_matches(trim(Property__c), '^PROP[0-9]+$') THEN TRY_CAST(substr(trim(Property__c), 5) AS BIGINT) END AS pk,
         CASE WHEN regexp_matches(substr(CreatedDate, 1, 10), '^\d{4}-\d{2}-\d{2}$')
              THEN CAST(try_strptime(substr(CreatedDate, 1, 10), '%Y-%m-%d') AS DATE) END AS created,
         coalesce(substr(CreatedDate, 1, 19), '') AS created_text,
         nullif(lower(trim(Email)), '') AS email,
         CASE WHEN coalesce(lower(trim(Email)), '') <> '' THEN 3 ELSE 0 END
         + CASE WHEN coalesce(trim(Phone), '') <> '' OR coalesce(trim(MobilePhone), '') <> '' THEN 2 ELSE 0 END
         + CASE WHEN coalesce(trim(FirstName), '') <> '' AND coalesce(trim(LastName), '') <> '' THEN 2 ELSE 0 END AS score
  FROM cur),
g AS (SELECT *, count(*) OVER w AS n, max(created) OVER w - min(created) OVER w AS span,
             first_value(Id) OVER (w ORDER BY score DESC, created_text, Id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS master
      FROM c WHERE pk IS NOT NULL AND created IS NOT NULL AND email IS NOT NULL
      WINDOW w AS (PARTITION BY run_date, email, pk))
SELECT run_date, Id AS lead_id, master AS master_id FROM g WHERE n >= 2 AND span <= 7 AND Id <> master
