SELECT DISTINCT id, icao, captured_at FROM adsb_snapshots o
WHERE captured_at IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM adsb_sessions s
  WHERE o.captured_at >= s.started_at AND o.captured_at < coalesce(s.ended_at, ${as_of})
)
