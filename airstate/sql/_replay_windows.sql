-- Every session clipped to each local day of the range it overlaps.
SELECT b.day, s.id AS session_id, s.started_at,
  greatest(s.started_at, b.day_start) AS window_start,
  least(b.day_end, coalesce(s.ended_at, ${as_of})) AS window_end
FROM ${fragment:days} AS b, adsb_sessions s
WHERE s.started_at < b.day_end AND (s.ended_at IS NULL OR s.ended_at > b.day_start)
