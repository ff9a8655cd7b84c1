-- Property-days whose attributed leases exceed actual leases.
SELECT DateKey, PropertyKey, NewLeases, AttributedNewLeases, AttributedNewLeases - NewLeases AS excess,
       'ATTR_CONFLICT' AS flag_type
FROM baseline_property_daily WHERE AttributedNewLeases > NewLeases
