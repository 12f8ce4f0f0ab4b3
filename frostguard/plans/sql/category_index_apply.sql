-- Indexes of each prepared row's values in the all-rows vocabularies.
WITH cleaned AS (
  SELECT r.*,
         concat_ws(' ', r.date, r.time) AS datetime_text,
         CASE WHEN regexp_full_match(concat_ws(' ', r.date, r.time),
                   '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(concat_ws(' ', r.date, r.time), '%m/%d/%Y %H:%M:%S') END AS ts,
         CASE WHEN isnan(r.fridge_temperature) THEN 'NaN'::DOUBLE
              WHEN r.fridge_temperature > 0 THEN ln(r.fridge_temperature) END AS fridge_temperature_log,
         trim(r.label, ' ') AS label_text,
         CAST(CASE trim(r.label, ' ') WHEN '0' THEN 0 WHEN '1' THEN 1 END AS INTEGER) AS label_int,
         trim(r.temp_condition, ' ') AS temp_condition_t,
         trim(r.type, ' ') AS type_t
  FROM fridge_readings r
), prepared AS (
  SELECT reading_id, device_id, date, time, fridge_temperature, fridge_temperature_log,
         temp_condition_t AS temp_condition, type_t AS type, label_int AS label,
         ts AS "timestamp", CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
         CASE WHEN ('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT % 10000 < 8000
              THEN 'train' ELSE 'test' END AS split,
         meta, source_file, ingested_at
  FROM cleaned
  WHERE label_int IS NOT NULL AND fridge_temperature_log IS NOT NULL
    AND NOT isnan(fridge_temperature_log) AND NOT isinf(fridge_temperature_log)
), stacked AS (
  SELECT 'temp_condition' AS column_name, trim(temp_condition, ' ') AS value FROM fridge_readings
  UNION ALL SELECT 'type', trim(type, ' ') FROM fridge_readings
  UNION ALL SELECT 'label', trim(CAST(label AS VARCHAR), ' ') FROM fridge_readings
), counted AS (
  SELECT column_name, value, count(*) AS count FROM stacked WHERE value IS NOT NULL GROUP BY ALL
), vocab AS (
  SELECT column_name, value, count,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1 AS INTEGER) AS index
  FROM counted
), sizes AS (
  SELECT column_name, count(*) AS n FROM vocab GROUP BY column_name
)
SELECT p.reading_id, p.ingested_at, p.split,
       CAST(coalesce(t.index, (SELECT n FROM sizes WHERE column_name = 'temp_condition')) AS DOUBLE) AS temp_condition_index,
       CAST(coalesce(y.index, (SELECT n FROM sizes WHERE column_name = 'type')) AS DOUBLE) AS type_index,
       CAST(coalesce(l.index, (SELECT n FROM sizes WHERE column_name = 'label')) AS DOUBLE) AS label_index
FROM prepared p
LEFT JOIN vocab t ON t.column_name = 'temp_condition' AND t.value = p.temp_condition
LEFT JOIN vocab y ON y.column_name = 'type' AND y.value = p.type
LEFT JOIN vocab l ON l.column_name = 'label' AND l.value = CAST(p.label AS VARCHAR)
