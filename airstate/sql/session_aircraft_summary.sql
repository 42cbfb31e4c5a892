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
rec AS (SELECT DISTINCT id, hex FROM ${fragment:records}),
a AS (
  SELECT l.session_id, count(*) AS aircraft FROM latest l JOIN rec ON rec.id = l.id
  WHERE rec.hex <> '' GROUP BY l.session_id
),
m AS (
  SELECT w.session_id, count(DISTINCT x.id) AS messages
  FROM w JOIN adsb_messages x ON x.received_at >= w.ws AND x.received_at < w.we GROUP BY w.session_id
),
f AS (SELECT session_id, min(captured_at) AS first_at, max(captured_at) AS last_at FROM obs GROUP BY session_id)
SELECT w.session_id, coalesce(a.aircraft, 0) AS aircraft, coalesce(m.messages, 0) AS messages, f.first_at, f.last_at
FROM w LEFT JOIN a USING (session_id) LEFT JOIN m USING (session_id) LEFT JOIN f USING (session_id)
