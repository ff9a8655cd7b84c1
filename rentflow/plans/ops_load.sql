-- Operations fact rows of source 4 per extract date and active property.
WITH t AS (
  SELECT run_date, CAST(trim(PropertyID) AS BIGINT) AS PropertyKey,
    CASE WHEN regexp_matches(trim(OccupiedUnits), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trunc(CAST(trim(OccupiedUnits) AS DOUBLE)) AS INTEGER) ELSE 0 END AS OccupiedUnits, CASE WHEN regexp_matches(trim(VacantUnits), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trunc(CAST(trim(VacantUnits) AS DOUBLE)) AS INTEGER) ELSE 0 END AS VacantUnits, CASE WHEN regexp_matches(trim(AvailableUnits), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trunc(CAST(trim(AvailableUnits) AS DOUBLE)) AS INTEGER) ELSE 0 END AS AvailableUnits,
    CASE WHEN regexp_matches(trim(MoveIns_Today), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trunc(CAST(trim(MoveIns_Today) AS DOUBLE)) AS INTEGER) ELSE 0 END AS MoveIns, CASE WHEN regexp_matches(trim(MoveOuts_Today), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trunc(CAST(trim(MoveOuts_Today) AS DOUBLE)) AS INTEGER) ELSE 0 END AS MoveOuts, CASE WHEN regexp_matches(trim(LeaseExpirations_Today), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trunc(CAST(trim(LeaseExpirations_Today) AS DOUBLE)) AS INTEGER) ELSE 0 END AS LeaseExpirations,
    CASE WHEN regexp_matches(trim(ScheduledMoveIns_Today), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trunc(CAST(trim(ScheduledMoveIns_Today) AS DOUBLE)) AS INTEGER) ELSE 0 END AS ScheduledMoveIns,
    coalesce(CASE WHEN regexp_matches(trim(LeaseExpirations_Next60D), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(LeaseExpirations_Next60D) AS DECIMAL(18,2)) END, 0) AS LeaseExpirations_Next60D,
    coalesce(CASE WHEN regexp_matches(trim(ScheduledMoveIns_Next60D), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(ScheduledMoveIns_Next60D) AS DECIMAL(18,2)) END, 0) AS ScheduledMoveIns_Next60D,
    ExtractTimestamp AS ex, CASE WHEN regexp_matches(AsOfDate, '^\d{2}/\d{2}/\d{4}$') THEN CAST(try_strptime(AsOfDate, '%m/%d/%Y') AS DATE) END AS as_of_date
  FROM ops_snapshots WHERE regexp_matches(trim(PropertyID), '^[0-9]+$')),
r AS (SELECT t.*, row_number() OVER (PARTITION BY run_date, t.PropertyKey ORDER BY ex DESC NULLS LAST, as_of_date DESC NULLS LAST) AS rn
      FROM t JOIN properties pr ON pr.PropertyKey = t.PropertyKey AND pr.IsActive = 1)
SELECT run_date, PropertyKey, OccupiedUnits, VacantUnits, AvailableUnits, MoveIns, MoveOuts, LeaseExpirations, ScheduledMoveIns,
       LeaseExpirations_Next60D, ScheduledMoveIns_Next60D, 4 AS DataSource
FROM r WHERE rn = 1
