SELECT DISTINCT * FROM adsb_snapshots
WHERE captured_at >= ${window_start} AND captured_at < ${window_end}
