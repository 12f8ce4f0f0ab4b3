-- One row per run: its best-status row and the number of log rows.
WITH n AS (
  SELECT *, upper(trim(status, ' ')) AS st,
         CASE upper(trim(status, ' ')) WHEN 'FINISHED' THEN 3 WHEN 'FAILED' THEN 2 WHEN 'RUNNING' THEN 1 ELSE 0 END AS rk
  FROM training_runs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY rk DESC, finished_at DESC NULLS LAST) AS pos,
         count(*) OVER (PARTITION BY run_id) AS log_rows
  FROM n
)
SELECT run_id, experiment, st AS status, started_at, finished_at,
       CAST(epoch(finished_at) - epoch(started_at) AS BIGINT) AS duration_seconds,
       num_trees, max_depth, accuracy, model_path, log_rows
FROM ranked WHERE pos = 1
