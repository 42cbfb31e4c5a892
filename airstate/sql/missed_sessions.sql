WITH t AS ${fragment:ticks}
SELECT id, started_at, ended_at FROM adsb_sessions
WHERE started_at <= ${tick_end} AND (ended_at IS NULL OR ended_at > ${tick_start})
  AND id NOT IN (SELECT session_id FROM t WHERE session_id IS NOT NULL)
