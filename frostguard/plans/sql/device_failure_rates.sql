-- Failure share per device, NULL device included.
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
)
SELECT device_id, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS failures,
       (count(*) FILTER (WHERE label = 1)) / count(*) AS failure_share
FROM prepared GROUP BY device_id
