-- Each run of the run log, folded from its events.
WITH e AS (SELECT DISTINCT * FROM pipeline_runs),
l AS (SELECT *, row_number() OVER (PARTITION BY RunId ORDER BY EventTime DESC, Status = 'RUNNING', EventId DESC) AS back FROM e),
s AS (SELECT RunId, min(EventTime) FILTER (Status = 'RUNNING') AS started_at FROM e GROUP BY RunId),
r AS (
  SELECT l.PipelineName AS pipeline, l.RunDate AS run_date, l.RunId AS run_id, s.started_at,
         CASE WHEN l.Status <> 'RUNNING' THEN l.EventTime END AS finished_at, l.Status AS status, l.RowsExtracted AS extracted,
         l.RowsLoaded AS loaded, l.RowsQuarantined AS quarantined, l.RowsFlagged AS flagged, l.ErrorMessage AS error
  FROM l JOIN s USING (RunId) WHERE back = 1)
SELECT pipeline, run_date, run_id, started_at, finished_at, status, date_diff('second', started_at, finished_at) AS duration_sec, extracted, loaded,
       quarantined, flagged, error, coalesce(sum(loaded) OVER (PARTITION BY run_date), 0)::BIGINT AS day_rows_loaded,
       row_number() OVER (ORDER BY coalesce(finished_at, started_at) DESC, pipeline, run_id) AS activity_seq
FROM r
