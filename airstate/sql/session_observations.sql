SELECT DISTINCT s.id AS session_id, o.id, o.icao, o.captured_at
FROM adsb_snapshots o JOIN adsb_sessions s
  ON o.captured_at >= s.started_at AND o.captured_at < coalesce(s.ended_at, ${as_of})
