-- One row per distinct raw row.
SELECT DISTINCT * FROM fridge_readings
