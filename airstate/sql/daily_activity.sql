WITH d AS ${fragment:days},
rec AS (SELECT DISTINCT id, captured_at, hex FROM ${fragment:records}),
o AS (
  SELECT d.day, count(DISTINCT rec.id) AS observations,
    count(DISTINCT CASE WHEN rec.hex <> '' THEN rec.hex END) AS aircraft
  FROM d JOIN rec ON rec.captured_at >= d.day_start AND rec.captured_at < d.day_end GROUP BY d.day
),
m AS (
  SELECT d.day, count(DISTINCT x.id) AS messages
  FROM d JOIN adsb_messages x ON x.received_at >= d.day_start AND x.received_at < d.day_end GROUP BY d.day
)
SELECT d.day, coalesce(o.observations, 0) AS observations, coalesce(m.messages, 0) AS messages,
  coalesce(o.aircraft, 0) AS aircraft
FROM d LEFT JOIN o USING (day) LEFT JOIN m USING (day)
