-- Polling ticks and the session active at each (latest started, highest id on ties).
WITH t AS (
  SELECT ${tick_start} + to_microseconds(r.k * ${refresh_us}) AS tick, r.k
  FROM range(0, ${tick_count}) AS r(k)
),
a AS (
  SELECT t.k, t.tick, s.id,
    row_number() OVER (PARTITION BY t.k ORDER BY s.started_at DESC, s.id DESC) AS rn
  FROM t JOIN adsb_sessions s ON s.started_at <= t.tick AND (s.ended_at IS NULL OR s.ended_at > t.tick)
)
SELECT t.k, t.tick, a.id AS session_id FROM t LEFT JOIN a ON a.k = t.k AND a.rn = 1
