SELECT tick, session_id FROM ${fragment:ticks}
