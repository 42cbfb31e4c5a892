WITH w AS (SELECT id AS session_id, started_at AS ws, coalesce(ended_at, ${as_of}) AS we FROM adsb_sessions),
obs AS (
  SELECT w.session_id, o.id, o.icao, o.captured_at
  FROM w JOIN adsb_snapshots o ON o.captured_at >= w.ws AND o.captured_at < w.we
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, icao ORDER BY captured_at DESC, id DESC) AS rn FROM obs
  ) WHERE rn = 1
),
c AS (SELECT session_id, icao, count(DISTINCT id) AS rows FROM obs GROUP BY session_id, icao),
rec AS (SELECT DISTINCT id, hex FROM ${fragment:records})
SELECT l.session_id, l.icao, rec.hex, l.captured_at AS last_at, c.rows
FROM latest l JOIN rec ON rec.id = l.id
JOIN c ON c.session_id = l.session_id AND c.icao IS NOT DISTINCT FROM l.icao
WHERE rec.hex <> ''
