WITH latest AS (
  SELECT id FROM (
    SELECT id, row_number() OVER (PARTITION BY icao ORDER BY captured_at DESC, id DESC) AS rn
    FROM adsb_snapshots WHERE captured_at >= ${window_start} AND captured_at < ${window_end}
  ) WHERE rn = 1
),
rec AS (SELECT * FROM ${fragment:records} AS r WHERE r.id IN (SELECT id FROM latest)),
aged AS (
  SELECT *, printf('%.1f', greatest(epoch_us(${window_end}) - epoch_us(captured_at), 0) / 1e6)::DOUBLE AS seen
  FROM rec
)
SELECT icao, captured_at, id, hex, 'adsb_icao' AS type, flight, r_registration AS r, r_type_code AS t,
  "desc", r_altitude AS alt_baro, r_speed AS gs, r_heading AS track, r_vertical_rate AS baro_rate,
  r_squawk AS squawk, seen, p_lat AS lat, p_lon AS lon,
  CASE WHEN p_lat IS NOT NULL THEN seen END AS seen_pos
FROM aged WHERE hex <> ''
