-- Comparable email, names and phone forms of every lead row.
WITH s AS (
  SELECT run_date, Id,
         nullif(lower(trim(Email)), '') AS email, nullif(lower(trim(FirstName)), '') AS first_name,
         nullif(lower(trim(LastName)), '') AS last_name,
         nullif(regexp_replace(Phone, '[^0-9]', '', 'g'), '') AS p,
         nullif(regexp_replace(MobilePhone, '[^0-9]', '', 'g'), '') AS m
  FROM crm_leads)
SELECT run_date, Id, email, first_name, last_name,
       p AS phone_digits, right(p, 10) AS phone_last10,
       CASE WHEN length(p) = 11 AND p LIKE '1%' THEN substr(p, 2) ELSE p END AS phone_no_country,
       m AS mobile_digits, right(m, 10) AS mobile_last10,
       CASE WHEN length(m) = 11 AND m LIKE '1%' THEN substr(m, 2) ELSE m END AS mobile_no_country
FROM s
