-- Per replay window: aircraft records, distinct messages, written flag.
WITH w AS ${fragment:replay_windows},
obs AS (
  SELECT w.day, w.session_id, o.id, o.icao, o.captured_at
  FROM w JOIN adsb_snapshots o ON o.captured_at >= w.window_start AND o.captured_at < w.window_end
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY day, session_id, icao ORDER BY captured_at DESC, id DESC) AS rn
    FROM obs
  ) WHERE rn = 1
),
rec AS (SELECT DISTINCT id, hex FROM ${fragment:records}),
a AS (
  SELECT l.day, l.session_id, count(*) AS aircraft FROM latest l JOIN rec ON rec.id = l.id
  WHERE rec.hex <> '' GROUP BY l.day, l.session_id
),
m AS (
  SELECT w.day, w.session_id, count(DISTINCT x.id) AS messages
  FROM w JOIN adsb_messages x ON x.received_at >= w.window_start AND x.received_at < w.window_end
  GROUP BY w.day, w.session_id
)
SELECT w.day, w.session_id, w.window_start, w.window_end, coalesce(a.aircraft, 0) AS aircraft,
  coalesce(m.messages, 0) AS messages, coalesce(a.aircraft, 0) > 0 AS written
FROM w LEFT JOIN a USING (day, session_id) LEFT JOIN m USING (day, session_id)
