-- Per forest setting: finished runs, mean accuracy and the best run.
WITH cand AS (
  SELECT DISTINCT * FROM training_runs
  WHERE experiment = 'fridge_failure' AND upper(trim(status, ' ')) = 'FINISHED'
    AND finished_at IS NOT NULL AND model_path IS NOT NULL AND accuracy IS NOT NULL
), per_run AS (
  SELECT num_trees, max_depth, run_id, max(accuracy) AS accuracy, max(finished_at) AS finished_at
  FROM cand GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY num_trees, max_depth ORDER BY accuracy DESC, finished_at DESC, run_id DESC) AS pos,
         count(*) OVER (PARTITION BY num_trees, max_depth) AS runs,
         avg(accuracy) OVER (PARTITION BY num_trees, max_depth) AS mean_accuracy
  FROM per_run
)
SELECT num_trees, max_depth, runs, mean_accuracy, run_id AS best_run_id, accuracy AS best_accuracy
FROM ranked WHERE pos = 1
