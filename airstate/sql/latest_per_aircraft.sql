SELECT id, icao, captured_at, callsign, registration, type_code, type_desc, altitude, speed,
  heading, vertical_rate, lat, lon, squawk, snapshot
FROM (
  SELECT *, row_number() OVER (PARTITION BY icao ORDER BY captured_at DESC, id DESC) AS rn
  FROM adsb_snapshots WHERE captured_at >= ${window_start} AND captured_at < ${window_end}
) WHERE rn = 1
