SELECT * FROM ${fragment:window_counts}
