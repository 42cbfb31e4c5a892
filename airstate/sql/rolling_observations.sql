SELECT DISTINCT * FROM adsb_snapshots WHERE captured_at >= ${live_lower}
