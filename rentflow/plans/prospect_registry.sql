-- Registry of live lead ids with a stable 63-bit key and first and last extract dates.
SELECT Id AS SourceId,
       CAST(CAST('0x' || substr(md5(Id), 1, 16) AS UBIGINT) & CAST(9223372036854775807 AS UBIGINT) AS BIGINT) AS ProspectKey,
       min(run_date) AS FirstSeen, max(run_date) AS LastSeen
FROM crm_leads WHERE trim(IsDeleted) = 'False' AND coalesce(trim(Id), '') <> ''
GROUP BY Id
