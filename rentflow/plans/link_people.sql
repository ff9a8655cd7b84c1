-- Leads joined by shared emails and phones, over any number of steps.
WITH RECURSIVE live AS (SELECT * FROM crm_leads WHERE trim(IsDeleted) = 'False'),
k AS (
  SELECT DISTINCT Id, lower(trim(Email)) AS key FROM live
  WHERE contains(Email, '@') AND NOT regexp_matches(lower(trim(Email)),
    'test@|noreply@|donotcontact@|@test\.com|@example\.com|@mailinator\.com|@guerrillamail\.com|fake@|no@no')
  UNION
  SELECT DISTINCT Id, right(d, 10) FROM (
    SELECT Id, regexp_replace(unnest([Phone, MobilePhone]), '[^0-9]', '', 'g') AS d FROM live)
  WHERE length(d) >= 10 AND right(d, 10) NOT IN ('5550000000', '0000000000', '1234567890', '1111111111', '2222222222', '9999999999')),
near AS (SELECT DISTINCT a.Id AS a, b.Id AS b FROM k a JOIN k b USING (key)),
reach AS (SELECT DISTINCT Id AS a, Id AS b FROM live UNION SELECT r.a, n.b FROM reach r JOIN near n ON n.a = r.b),
p AS (SELECT a AS lead_id, min(b) AS person_id FROM reach GROUP BY a)
SELECT lead_id, person_id, count(*) OVER (PARTITION BY person_id) AS person_leads FROM p
