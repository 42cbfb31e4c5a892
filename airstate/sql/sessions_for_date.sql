WITH d AS (
  SELECT timezone(${tz}, CAST(${replay_date} AS TIMESTAMP)) AS day_start,
    least(timezone(${tz}, CAST(${replay_date} + INTERVAL 1 DAY AS TIMESTAMP)), ${as_of}) AS day_end
)
SELECT id, started_at, ended_at,
  CAST(row_number() OVER (ORDER BY started_at, id) AS INTEGER) AS position
FROM adsb_sessions, d
WHERE started_at < day_end AND (ended_at IS NULL OR ended_at > day_start)
