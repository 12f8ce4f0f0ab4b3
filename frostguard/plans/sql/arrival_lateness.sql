-- Arrival lag bands: rows, share and the largest lag in whole seconds.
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
), lagged AS (
  SELECT CAST(trunc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS lag FROM cleaned
), banded AS (
  SELECT CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'early' WHEN lag < 60 THEN 'under_1m'
              WHEN lag < 3600 THEN 'under_1h' WHEN lag < 86400 THEN 'under_1d'
              WHEN lag < 604800 THEN 'under_7d' ELSE 'over_7d' END AS band, lag
  FROM lagged
)
SELECT band, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share, max(lag) AS max_lag_seconds
FROM banded GROUP BY band
