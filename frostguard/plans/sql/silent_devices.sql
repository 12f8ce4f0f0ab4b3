WITH times AS (
  SELECT device_id, received_at, try_strptime(concat_ws(' ', date, time), '%m/%d/%Y %H:%M:%S') AS t
  FROM incoming_readings
  WHERE regexp_full_match(concat_ws(' ', date, time), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
newest AS (SELECT max(t) AS t FROM times WHERE device_id IS NOT NULL AND t <= received_at),
following AS (
  SELECT device_id, t, lead(t) OVER (PARTITION BY device_id ORDER BY t) AS next_at
  FROM times WHERE device_id IS NOT NULL AND t IS NOT NULL
)
SELECT device_id, following.t AT TIME ZONE 'UTC' AS silent_since, next_at AT TIME ZONE 'UTC' AS resumed_at
FROM following, newest
WHERE coalesce(next_at, newest.t) - following.t > INTERVAL 24 HOURS
