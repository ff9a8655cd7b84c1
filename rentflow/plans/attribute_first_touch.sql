-- first-touch credit per kept journey touch.
WITH e AS (
  SELECT ProspectKey, VendorKey, FunnelStageKey, TouchTime,
         CAST(LeaseDate - CAST(TouchTime AS DATE) AS INTEGER) AS days
  FROM journey_touches
  WHERE Converted = 1 AND LeaseDate IS NOT NULL AND LeaseDate - CAST(TouchTime AS DATE) BETWEEN 0 AND 7),
o AS (SELECT *, row_number() OVER (PARTITION BY ProspectKey ORDER BY TouchTime, VendorKey, FunnelStageKey) - 1 AS pos,
             count(*) OVER (PARTITION BY ProspectKey) AS n FROM e),
k AS (SELECT ProspectKey, VendorKey, days,
             CAST(CASE WHEN n <= 3 THEN pos + 1 WHEN pos = 0 THEN 1 WHEN pos = n // 2 THEN 2 ELSE 3 END AS INTEGER) AS t,
             CAST(least(n, 3) AS INTEGER) AS k
      FROM o WHERE n <= 3 OR pos = 0 OR pos = n // 2 OR pos = n - 1),
c AS (SELECT *,
        CASE WHEN t = 1 THEN 1.0 ELSE 0.0 END AS first_touch,
        CASE WHEN t = k THEN 1.0 ELSE 0.0 END AS last_touch,
        1.0 / k AS linear,
        exp(-0.1 * days) / sum(exp(-0.1 * days)) OVER (PARTITION BY ProspectKey) AS time_decay,
        CASE WHEN k = 1 THEN 1.0 WHEN k = 2 THEN 0.5 WHEN t = 1 OR t = k THEN 0.4 ELSE 0.2 / (k - 2) END AS u_shape,
        CASE WHEN k = 1 THEN 1.0 WHEN k = 2 THEN 0.5
             WHEN t = k // 2 + 1 THEN CASE WHEN k = 3 THEN 0.4 ELSE 0.3 END
             WHEN t = 1 OR t = k THEN 0.3 ELSE 0.1 / (k - 3) END AS w_shape
      FROM k)
SELECT ProspectKey, t AS TouchNumber, VendorKey, CAST(first_touch AS DOUBLE) AS credit FROM c
