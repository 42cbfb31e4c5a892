WITH aged AS (
  SELECT *, CASE WHEN captured_at IS NOT NULL THEN
    printf('%.1f', greatest(epoch_us(${as_of}) - epoch_us(captured_at), 0) / 1e6)::DOUBLE END AS seen
  FROM ${fragment:records}
)
SELECT id, hex, 'adsb_icao' AS type, flight, r_registration AS r, r_type_code AS t, "desc",
  r_altitude AS alt_baro, r_speed AS gs, r_heading AS track, r_vertical_rate AS baro_rate,
  r_squawk AS squawk, seen, p_lat AS lat, p_lon AS lon,
  CASE WHEN p_lat IS NOT NULL THEN coalesce(seen, 0.0) END AS seen_pos
FROM aged WHERE hex <> ''
