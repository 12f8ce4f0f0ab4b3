-- Date and time joined with one space; NULL parts skipped, two NULLs give ''.
SELECT reading_id, ingested_at,
       CASE WHEN date IS NULL AND time IS NULL THEN ''
            WHEN date IS NULL THEN time
            WHEN time IS NULL THEN date
            ELSE date || ' ' || time END AS datetime_text
FROM fridge_readings
