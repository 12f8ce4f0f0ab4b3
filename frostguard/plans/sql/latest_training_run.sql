-- Newest finished run of the experiment, ties to the greater run id.
WITH cand AS (
  SELECT DISTINCT * FROM training_runs
  WHERE experiment = 'fridge_failure' AND upper(trim(status, ' ')) = 'FINISHED'
    AND finished_at IS NOT NULL AND model_path IS NOT NULL
)
SELECT run_id, finished_at, num_trees, max_depth, accuracy, model_path
FROM cand ORDER BY finished_at DESC, run_id DESC LIMIT 1
