SELECT s.id AS session_id, count(DISTINCT m.id) AS messages
FROM adsb_sessions s LEFT JOIN adsb_messages m
  ON m.received_at >= s.started_at AND m.received_at < coalesce(s.ended_at, ${as_of})
GROUP BY s.id
