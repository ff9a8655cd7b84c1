-- Sanity statistics of the daily operations baseline per property.
SELECT b.PropertyKey, count(*) AS days,
       count(*) FILTER (WHERE b.OccupiedUnits > pr.TotalUnits) AS over_capacity,
       count(*) FILTER (WHERE b.VacantUnits < 0) AS negative_vacancy,
       count(*) FILTER (WHERE b.MoveIns = 0) / count(*) AS zero_movein_share,
       max(CASE WHEN b.LeaseExpirations_Next60D > 0
                THEN CAST(b.ScheduledMoveIns_Next60D AS DOUBLE) / CAST(b.LeaseExpirations_Next60D AS DOUBLE) END) AS peak_coverage,
       max(CASE WHEN b.NewLeases > 0 THEN b.AttributedNewLeases / b.NewLeases END) AS peak_attribution
FROM baseline_property_daily b LEFT JOIN properties pr ON pr.PropertyKey = b.PropertyKey
GROUP BY b.PropertyKey
