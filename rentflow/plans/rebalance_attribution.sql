-- Attributed leases capped at actual leases with the excess moved to the month's days with most room.
WITH d AS (SELECT DateKey, PropertyKey, NewLeases, AttributedNewLeases,
                  date_trunc('month', strptime(CAST(DateKey AS VARCHAR), '%Y%m%d')) AS month,
                  least(AttributedNewLeases, NewLeases) AS capped, NewLeases - least(AttributedNewLeases, NewLeases) AS spare
           FROM baseline_property_daily),
e AS (SELECT *, sum(greatest(AttributedNewLeases - NewLeases, 0)) OVER (PARTITION BY PropertyKey, month) AS excess,
             coalesce(sum(spare) OVER (PARTITION BY PropertyKey, month ORDER BY spare DESC, DateKey
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
      FROM d)
SELECT DateKey, PropertyKey, NewLeases, CAST(capped + least(spare, greatest(0, excess - prior)) AS INTEGER) AS AttributedNewLeases
FROM e
