-- Typed lead fields parsed from their text cells.
SELECT run_date, Id,
  CASE WHEN regexp_matches(substr(CreatedDate, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
       THEN try_strptime(substr(CreatedDate, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS created_ts,
  CASE WHEN regexp_matches(substr(SystemModstamp, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
       THEN try_strptime(substr(SystemModstamp, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS modstamp_ts,
  CASE WHEN regexp_matches(substr(ConvertedDate, 1, 10), '^\d{4}-\d{2}-\d{2}$')
       THEN CAST(try_strptime(substr(ConvertedDate, 1, 10), '%Y-%m-%d') AS DATE) END AS converted_date,
  CASE trim(IsConverted) WHEN 'True' THEN true WHEN 'False' THEN false END AS is_converted,
  CASE trim(IsDeleted) WHEN 'True' THEN true WHEN 'False' THEN false END AS is_deleted,
  CASE WHEN regexp_matches(trim(Property__c), '^PROP[0-9]+$') THEN TRY_CAST(substr(trim(Property__c), 5) AS BIGINT) END AS property_key
FROM crm_leads
