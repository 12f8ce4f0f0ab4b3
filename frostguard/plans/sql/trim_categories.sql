-- Category and label text without outer U+0020 spaces.
SELECT reading_id, ingested_at, trim(temp_condition, ' ') AS temp_condition,
       trim(type, ' ') AS type, trim(label, ' ') AS label
FROM fridge_readings
