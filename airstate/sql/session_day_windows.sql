SELECT day, session_id, started_at, window_start, window_end FROM ${fragment:replay_windows}
