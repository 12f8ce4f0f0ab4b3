-- Newest row per reading id with the number of distinct versions.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) AS pos,
         count(DISTINCT ingested_at) OVER (PARTITION BY reading_id) AS versions
  FROM fridge_readings
)
SELECT reading_id, device_id, date, time, fridge_temperature, temp_condition, type, label, meta,
       source_file, ingested_at, versions
FROM ranked WHERE pos = 1
