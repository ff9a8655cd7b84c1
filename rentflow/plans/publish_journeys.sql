-- Every published touch with its place in the prospect's journey and its time-decay credit.
WITH n AS (
  SELECT *, CAST(TouchTime AS DATE) AS day,
         row_number() OVER (PARTITION BY ProspectKey ORDER BY TouchTime, VendorKey, FunnelStageKey, PropertyKey) AS TouchNumber,
         count(*) OVER (PARTITION BY ProspectKey) AS TotalTouches
  FROM journey_touches),
e AS (
  SELECT ProspectKey, TouchNumber, LeaseDate - day AS days,
         row_number() OVER (PARTITION BY ProspectKey ORDER BY TouchNumber) - 1 AS pos, count(*) OVER (PARTITION BY ProspectKey) AS k
  FROM n WHERE Converted = 1 AND LeaseDate - day BETWEEN 0 AND 7),
c AS (
  SELECT ProspectKey, TouchNumber, round(exp(-0.1 * days) / sum(exp(-0.1 * days)) OVER (PARTITION BY ProspectKey), 6) AS credit, pos = k - 1 AS is_last
  FROM e WHERE k <= 3 OR pos IN (0, k // 2, k - 1))
SELECT n.ProspectKey, n.TouchNumber, n.TotalTouches, n.PropertyKey, CAST(strftime(n.day, '%Y%m%d') AS INT) AS DateKey, n.VendorKey, v.ChannelKey,
       n.FunnelStageKey, CASE WHEN n.Converted = 1 THEN n.LeaseDate - n.day END AS DaysBeforeLease, CAST(strftime(n.LeaseDate, '%Y%m%d') AS INT) AS LeaseDateKey,
       n.Converted, coalesce(c.credit, 0) AS AttributedCredit, CASE WHEN c.is_last THEN 1 ELSE 0 END AS IsDirectCredit,
       CASE WHEN NOT c.is_last THEN 1 ELSE 0 END AS IsAssistedCredit, n.LeaseValueAnnual, 1 AS DataSource
FROM n LEFT JOIN c USING (ProspectKey, TouchNumber) LEFT JOIN ad_vendors v ON v.VendorKey = n.VendorKey
WHERE n.day NOT IN (SELECT day FROM n WHERE Converted = 1 AND LeaseDate IS NULL)
