-- Seeded md5 bucket and split per distinct reading id.
WITH ids AS (SELECT DISTINCT reading_id FROM fridge_readings), b AS (
  SELECT reading_id,
         CAST(('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT % 10000 AS INTEGER) AS bucket
  FROM ids
)
SELECT reading_id, bucket, CASE WHEN bucket < 8000 THEN 'train' ELSE 'test' END AS split FROM b
