WITH w AS (
  SELECT id AS session_id, started_at AS s, coalesce(ended_at, ${as_of}) AS e FROM adsb_sessions
  WHERE started_at < coalesce(ended_at, ${as_of})
),
marks AS (
  SELECT session_id, s AS mark FROM w
  UNION SELECT session_id, e FROM w
  UNION SELECT session_id, received_at FROM w JOIN adsb_messages ON received_at >= s AND received_at < e
),
gaps AS (
  SELECT session_id, lag(mark) OVER (PARTITION BY session_id ORDER BY mark) AS silent_from, mark AS silent_to FROM marks
)
SELECT *, (epoch_us(silent_to) - epoch_us(silent_from)) / 1e6 AS seconds
FROM gaps WHERE epoch_us(silent_to) - epoch_us(silent_from) > 60000000
