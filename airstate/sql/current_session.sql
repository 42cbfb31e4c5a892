SELECT id, started_at, ended_at FROM adsb_sessions
WHERE started_at <= ${live_as_of} AND (ended_at IS NULL OR ended_at > ${live_as_of})
ORDER BY started_at DESC, id DESC LIMIT 1
