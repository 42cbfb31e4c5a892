WITH sp AS (
  SELECT id, started_at AS s, coalesce(ended_at, ${as_of}) AS e FROM adsb_sessions
  WHERE coalesce(ended_at, ${as_of}) > started_at
)
SELECT a.id AS first_id, b.id AS second_id,
  CASE WHEN b.e <= a.e THEN 'nested' ELSE 'overlap' END AS kind,
  (epoch_us(least(a.e, b.e)) - epoch_us(b.s)) / 1e6 AS overlap_seconds
FROM sp a JOIN sp b
  ON a.id <> b.id AND (a.s < b.s OR (a.s = b.s AND a.id < b.id)) AND b.s < a.e
