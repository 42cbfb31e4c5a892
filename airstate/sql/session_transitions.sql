WITH t AS ${fragment:ticks},
p AS (SELECT tick, lag(session_id) OVER (ORDER BY k) AS previous_session_id, session_id FROM t)
SELECT tick, previous_session_id, session_id,
  CASE WHEN previous_session_id IS NULL THEN 'open' WHEN session_id IS NULL THEN 'close' ELSE 'switch' END AS kind
FROM p WHERE previous_session_id IS DISTINCT FROM session_id
