-- Missing, padded and unusable values per raw column.
WITH r AS (SELECT * FROM fridge_readings), n AS (SELECT count(*) AS rows FROM r)
SELECT 'date' AS column_name, (SELECT rows FROM n) AS rows, count(*) FILTER (WHERE date IS NULL) AS nulls,
       count(*) FILTER (WHERE date LIKE ' %' OR date LIKE '% ') AS padded,
       count(*) FILTER (WHERE date IS NOT NULL AND NOT (regexp_full_match(date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4}')
                                                    AND try_strptime(date, '%m/%d/%Y') IS NOT NULL)) AS unusable
FROM r
UNION ALL
SELECT 'time', (SELECT rows FROM n), count(*) FILTER (WHERE time IS NULL),
       count(*) FILTER (WHERE time LIKE ' %' OR time LIKE '% '),
       count(*) FILTER (WHERE time IS NOT NULL AND NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
FROM r
UNION ALL
SELECT 'fridge_temperature', (SELECT rows FROM n), count(*) FILTER (WHERE fridge_temperature IS NULL), 0,
       count(*) FILTER (WHERE fridge_temperature IS NOT NULL AND (isnan(fridge_temperature) OR fridge_temperature <= 0))
FROM r
UNION ALL
SELECT 'temp_condition', (SELECT rows FROM n), count(*) FILTER (WHERE temp_condition IS NULL),
       count(*) FILTER (WHERE temp_condition LIKE ' %' OR temp_condition LIKE '% '),
       count(*) FILTER (WHERE trim(temp_condition, ' ') = '')
FROM r
UNION ALL
SELECT 'type', (SELECT rows FROM n), count(*) FILTER (WHERE type IS NULL),
       count(*) FILTER (WHERE type LIKE ' %' OR type LIKE '% '),
       count(*) FILTER (WHERE trim(type, ' ') = '')
FROM r
UNION ALL
SELECT 'label', (SELECT rows FROM n), count(*) FILTER (WHERE label IS NULL),
       count(*) FILTER (WHERE label LIKE ' %' OR label LIKE '% '),
       count(*) FILTER (WHERE label IS NOT NULL AND trim(label, ' ') NOT IN ('0', '1'))
FROM r
