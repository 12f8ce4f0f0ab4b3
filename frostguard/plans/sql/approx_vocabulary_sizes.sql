-- Distinct trimmed values per categorical column.
WITH stacked AS (
  SELECT 'temp_condition' AS column_name, trim(temp_condition, ' ') AS value FROM fridge_readings
  UNION ALL SELECT 'type', trim(type, ' ') FROM fridge_readings
  UNION ALL SELECT 'label', trim(CAST(label AS VARCHAR), ' ') FROM fridge_readings
), counted AS (
  SELECT column_name, value, count(*) AS count FROM stacked WHERE value IS NOT NULL GROUP BY ALL
), vocab AS (
  SELECT column_name, value, count,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1 AS INTEGER) AS index
  FROM counted
)
SELECT column_name, count(*) AS approx_distinct FROM vocab GROUP BY column_name
